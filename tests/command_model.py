"""A one-command-at-a-time model of a command feed, for checking the set-based version.

Plain Python over plain dicts: it walks the distinct commands in ``seq`` order
and mutates a live dict and a history dict exactly as per-row triggers would.
"""

from __future__ import annotations

import copy

UPDATE_LIKE = ("update", "soft_delete", "restore")


def run_feed(live_rows, history_rows, commands, business, ops, insert_required, update_required,
             insert_defaults=None, propagate_deleted=False, cascade_history=False, arrival_order=False, check=None):
    """Apply ``commands`` one by one. ``check`` tells from a command and the live rows whether it
    breaks a rule between rows. With ``arrival_order`` in (received, seq) order, rejecting
    a command whose seq is below the highest seq already applied to its id."""
    insert_defaults = insert_defaults or {}
    live = {}
    for r in live_rows:
        if r["id"] not in live or r["_v"] > live[r["id"]]["_v"]:
            live[r["id"]] = dict(r)
    history = {}
    for r in history_rows:
        history.setdefault((r["id"], r["_v"]), dict(r))
    max_id = max([k for k in live] + [k for k, _ in history] + [0])
    outcomes = {}
    seen = {}
    for c in commands:
        seen.setdefault(c["seq"], c)
    order = sorted(seen, key=(lambda s: (seen[s]["received"], s)) if arrival_order else None)
    applied_seq = {}
    for seq in order:
        c = seen[seq]
        op, target = c["op"], c["id"]
        assigned = list(c["assigned"] or [])
        payload = c["payload"] or {}
        broken = c.get("broken") or (check is not None and op in ("insert", "update") and check(c, live))
        if op not in ops:
            outcomes[seq] = (target, "unknown_op", None)
            continue
        if target is not None and seq < applied_seq.get(target, seq):
            outcomes[seq] = (target, "out_of_order", None)
            continue
        if op == "insert":
            if broken:
                outcomes[seq] = (target, "broken_rule", None)
                continue
            if not all(col in assigned and payload.get(col) is not None for col in insert_required):
                outcomes[seq] = (target, "null_required", None)
                continue
            new_id = target if target is not None else max_id + 1
            if new_id in live:
                outcomes[seq] = (new_id, "existing_id", None)
                continue
            row = {"id": new_id, "_v": 1}
            for col in business:
                value = payload.get(col) if col in assigned else None
                if value is None and col in insert_defaults:
                    value = insert_defaults[col]
                row[col] = value
            row.update(created=c["ts"], updated=c["ts"], deleted=None)
            live[new_id] = row
            max_id = max(max_id, new_id)
            outcomes[seq] = (new_id, "applied", 1)
            applied_seq[new_id] = max(applied_seq.get(new_id, seq), seq)
        elif op in UPDATE_LIKE:
            if target is None or target not in live:
                outcomes[seq] = (target, "missing_row", None)
                continue
            if op == "update" and broken:
                outcomes[seq] = (target, "broken_rule", None)
                continue
            if op == "update" and any(col in assigned and payload.get(col) is None for col in update_required):
                outcomes[seq] = (target, "null_required", None)
                continue
            old = live[target]
            history[(target, old["_v"])] = copy.copy(old)
            new = copy.copy(old)
            if op == "update":
                for col in business:
                    if col in assigned:
                        new[col] = payload.get(col)
            elif op == "soft_delete":
                new["deleted"] = c["ts"]
            else:
                new["deleted"] = None
            new["_v"] = old["_v"] + 1
            new["updated"] = c["ts"]
            live[target] = new
            if propagate_deleted and ((old["deleted"] is None) != (new["deleted"] is None)):
                for key, row in history.items():
                    if key[0] == target:
                        row["deleted"] = new["deleted"]
            outcomes[seq] = (target, "applied", new["_v"])
            applied_seq[target] = max(applied_seq.get(target, seq), seq)
        else:
            if target is None or target not in live:
                outcomes[seq] = (target, "no_row", None)
            elif not c.get("allow_delete"):
                outcomes[seq] = (target, "no_permission", None)
            else:
                del live[target]
                if cascade_history:
                    for key in [k for k in history if k[0] == target]:
                        del history[key]
                outcomes[seq] = (target, "applied", None)
                applied_seq[target] = max(applied_seq.get(target, seq), seq)
    return live, history, outcomes


def optimistic(live_rows, commands):
    """Version-checked updates one by one: ``seq -> (accepted, new_v)``."""
    version = {r["id"]: r["_v"] for r in live_rows}
    seen = {}
    for c in commands:
        if c["op"] == "update" and c["expected_v"] is not None:
            seen.setdefault(c["seq"], c)
    out = {}
    for seq in sorted(seen):
        c = seen[seq]
        if c["id"] in version and version[c["id"]] == c["expected_v"]:
            version[c["id"]] += 1
            out[seq] = (True, version[c["id"]])
        else:
            out[seq] = (False, None)
    return out
