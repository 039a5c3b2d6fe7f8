"""The digest index on rows made up for the test."""

import re
from hashlib import sha256

from ledgerline.llm import digest_index, frames
from ledgerline.session import new_work_dir

SCHEMA = "doc_id long, text string, digest string, keep_id int"  # two columns share names with results


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def plain(rows, known):
    """One row per document, by going through them group by group."""
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        stays = known.setdefault(text, min((i for i in ids if i is not None), default=None))
        out += [(i, sha256(text.encode()).hexdigest(), stays, len(ids), i == stays) for i in ids]
    return sorted(out, key=repr)


def test_batches_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(frames, "COMMON", 4)  # some texts are common even here
    index = digest_index.DigestIndex(spark, new_work_dir(spark, "digests"), buckets=3)
    first = [(9, "a  b"), (3, "a\t\nb"), (5, "a b "), (7, None), (6, ""), (8, " "), (4, "long " * 300_000), (2, "long " * 300_000),
             (None, "a b"), (None, "nobody"), (11, "a b"), *((100 + i, "hot") for i in range(40))]
    known = {}
    expected = plain(first, known)
    assert sorted(map(tuple, index.add(frame(spark, first)).collect()), key=repr) == expected
    assert sorted(map(tuple, index.add(frame(spark, first)).collect()), key=repr) == expected
    second = [(1, "a b"), (20, "new"), (21, "new"), (22, "hot")]
    assert sorted(map(tuple, index.add(frame(spark, second)).collect()), key=repr) == plain(second, known)
    assert index.rows().count() == len(known)


def test_empty_table_and_reopening(spark):
    path = new_work_dir(spark, "digests")
    assert digest_index.DigestIndex(spark, path, 3).add(frame(spark, [])).collect() == []
    digest_index.DigestIndex(spark, path, 3).add(frame(spark, [(5, "a")])).collect()
    again = digest_index.DigestIndex(spark, path, 3).add(frame(spark, [(1, "a")])).first()
    assert (again["keep_id"], again["kept"]) == (5, False)


def test_the_index_is_not_shuffled(spark):
    index = digest_index.DigestIndex(spark, new_work_dir(spark, "digests"), 3)
    index.add(frame(spark, [(1, "a")])).collect()
    plan = index.rows().groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
