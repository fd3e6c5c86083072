"""Tests for license detection. All copyright holders are fictional."""

from pyspark.sql.functions import col

from clareira.llm.licenses import (
    ALL_RIGHTS_RESERVED,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    scan_licenses,
)
from clareira.llm.queries import license_notices
from tests.llm.helpers import (
    documents,
    evaluate_column_function,
    get_executed_plan,
    random_text,
    records,
)

BSD = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior permission.
"""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy.\n"
)
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies."
)
GNU = """# You can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

LICENSES_BY_NOTICE = {
    BSD: ["BSD-2-Clause"],
    BSD + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    f"{MIT_NOTICE} {MIT_GRANT}": [],
    f"{MIT_GRANT} Then something else. {MIT_NOTICE}": [],
    GNU: ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "// SPDX-License-Identifier: LGPL-2.1+\nint main() {}": ["LGPL-2.1-or-later"],
    "Released under GPLv3": ["GPL-3.0-only"],
    "no full stop\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0.": ["Apache-2.0"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC-SA 4.0. Text. Released under MIT.": [
        "CC-BY-NC-SA-4.0",
        "MIT",
    ],
    "Licensed under CC BY 4.0. Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Distributed under a 3-clause BSD, or under the GNU GPL v2.": [
        "BSD-3-Clause",
        "GPL-2.0-only",
    ],
    "All rights reserved.": [ALL_RIGHTS_RESERVED],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and has a driving permit.": [],
    "Licensed under the GPL v2 or later, or under the LGPL v3.": [
        "GPL-2.0-or-later",
        "LGPL-3.0-only",
    ],
    "Released under GPL v2 only, and needs Python 3 or later.": ["GPL-2.0-only"],
    "Dual-licensed under Apache 2.0 or MIT.": ["Apache-2.0", "MIT"],
    "Released under MIT, not under the GPL v3.": ["MIT"],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["MIT", "GPL-3.0-only"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "/* SPDX-License-Identifier: (ISC OR MPL-2.0) AND Made-Up-1.0 */": [
        "ISC",
        "MPL-2.0",
    ],
    "She worked under MIT professors for years.": [],
    "The data was published under MIT supervision.": [],
    "This code was never released under the GPL v3.": [],
}


def test_detects_licenses_in_order_of_appearance(spark):
    results = evaluate_column_function(spark, scan_licenses, list(LICENSES_BY_NOTICE))
    assert (
        dict(zip(LICENSES_BY_NOTICE, (result["licenses"] for result in results)))
        == LICENSES_BY_NOTICE
    )


def test_report_lists_licenses_from_concatenated_notices(spark, draw, tmp_path):
    standalone_notices = [
        notice for notice in LICENSES_BY_NOTICE if MIT_GRANT not in notice
    ]
    notices_by_doc = [
        draw.choices(standalone_notices, k=draw.randint(0, 4)) for _ in range(200)
    ]
    texts = [
        "".join(f"{random_text(draw, 9)}.\n\n{notice}\n\n" for notice in notices)
        for notices in notices_by_doc
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row in records(license_notices(spark, str(tmp_path))):
        names = dict.fromkeys(
            name
            for notice in notices_by_doc[row["doc_id"]]
            for name in LICENSES_BY_NOTICE[notice]
        )
        assert row["licenses"] == [
            name for name in names if name != ALL_RIGHTS_RESERVED or len(names) == 1
        ]
        assert row["n_unknown"] >= texts[row["doc_id"]].count("Made-Up")


def test_scan_reports_sequence_and_unknown_count_for_edge_case_texts(spark, draw):
    long_text = ". ".join(random_text(draw, 10) for _ in range(20_000))
    texts = [
        None,
        "",
        "...",
        f"{long_text}. All rights reserved. {long_text}. Licensed on terms of our own.",
    ]
    assert [
        tuple(result.values())
        for result in evaluate_column_function(spark, scan_licenses, texts)
    ] == [
        *[([], "", 0)] * 3,
        ([ALL_RIGHTS_RESERVED], "AllRights - ?", 1),
    ]


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for _, sequence in LICENSE_RULES for name in sequence.split()
    } <= SENTENCE_PATTERNS.keys()


def test_scan_uses_no_python_udfs(spark):
    assert "Python" not in get_executed_plan(
        documents(spark, [(1, "")]).select(scan_licenses(col("text")))
    )
