"""Licence notices as they stand in files and on pages."""

import pytest

from ledgerline.llm.license_rules import standard_rules
from ledgerline.llm.license_scans import Scanner

SCANNER = Scanner(standard_rules())


@pytest.mark.parametrize("text,labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction", {"mit"}),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", {"bsd"}),
    ("* Neither the name of Example Corp. nor the names of its contributors may be used to endorse or promote products", {"bsd-3-clause"}),
    ("it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of "
     "the License, or (at your option) any later version.", {"gpl-3.0"}),
    ("GNU Lesser General Public License as published by the Free Software Foundation; version 2.1 of the License", {"lgpl-2.1"}),
    ("Creative Commons Attribution-ShareAlike 4.0 International", {"cc-by-sa-4.0"}),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", {"cc-by-nc-nd-4.0"}),
    ("License: Apache-2.0", {"apache-2.0"}), ("GPLv3", {"gpl-3.0"}), ("GPL-2.0", {"gpl-2.0"}), ("AGPL v3", {"agpl-3.0"}),
    ("our apache 2 helicopters and the general public", set()),
])
def test_notice(text, labels):
    assert {rule.label for rule, _, _ in SCANNER.scan(text)[1]} == labels
