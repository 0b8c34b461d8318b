"""Licence notices, in texts made up for the test."""

import random

from basketflow.llm.licences import licence_notices

MIT = """Copyright (c) 2024 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or"""


def _prose(rng, n):
    words = "the of a river garden stone under work is in this quiet morning walked free and to any person with use".split()
    return [" ".join(rng.choices(words, k=12)) for _ in range(n)]


def _families(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.line, r.family) for r in licence_notices(docs).collect()}


def test_footer_of_a_third_of_all_documents_is_found_in_each(spark):
    rng = random.Random(1)
    footers = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "This work is in the public domain."]
    for footer, family in zip(footers, ("mit", "creative-commons-noncommercial", "public-domain")):
        texts = ["\n".join(_prose(rng, 3) + [footer] * (i % 3 == 0)) for i in range(300)]
        assert _families(spark, texts) == {(i, 3, family) for i in range(0, 300, 3)}


def test_wrapped_notices_have_their_family(spark):
    rng = random.Random(2)
    texts = [MIT, GPL, *("\n".join(_prose(rng, 5)) for _ in range(100))]
    found = _families(spark, texts)
    assert {(0, 2, "mit"), (1, 0, "gpl")} <= found
    assert not {(0, 2, "unknown"), (0, 3, "unknown"), (1, 0, "unknown"), (1, 1, "unknown")} & found


#: Notices in other words than those the model learns from.
UNSEEN = {
    "apache": ["SPDX-License-Identifier: Apache-1.1", "Distributed under the Apache License 2.0"],
    "mit": ["Released under the MIT License", "This project is licensed under the terms of the MIT license."],
    "isc": ["Distributed under the ISC License", "// SPDX-License-Identifier: ISC"],
    "bsd": ["SPDX-License-Identifier: BSD-2-Clause", "Released under the BSD 2-Clause License."],
    "gpl": ["SPDX-License-Identifier: GPL-2.0-only", "This work is licensed under the GNU General Public License, version 3."],
    "lgpl": ["SPDX-License-Identifier: LGPL-3.0-only", "Released under the GNU Lesser General Public License, version 3"],
    "agpl": ["SPDX-License-Identifier: AGPL-3.0-or-later", "Released under the GNU Affero General Public License v3"],
    "mozilla": ["/* SPDX-License-Identifier: MPL-2.0 */", "Distributed under the Mozilla Public License 1.1"],
    "eclipse": ["SPDX-License-Identifier: EPL-1.0", "Released under the Eclipse Public License - v 1.0"],
    "boost": ["SPDX-License-Identifier: BSL-1.0", "Released under the Boost Software License"],
    "creative-commons": ["CC BY-SA 3.0", "Text is licensed under CC BY-SA 3.0"],
    "creative-commons-noncommercial": ["CC BY-NC 2.0", "Photos are licensed under CC BY-NC-SA 3.0"],
    "public-domain": ["SPDX-License-Identifier: CC0-1.0", "This book is in the public domain."],
    "all-rights-reserved": ["(c) 2019 Some Company. All rights reserved."],
}


def test_unseen_notices_of_every_family(spark):
    rng = random.Random(3)
    wanted = [(family, text) for family, texts in UNSEEN.items() for text in texts]
    found = _families(spark, [*(text for _, text in wanted), *("\n".join(_prose(rng, 5)) for _ in range(200))])
    named = {doc_id: family for doc_id, _, family in found}
    wrong = [(family, text, named.get(i)) for i, (family, text) in enumerate(wanted) if named.get(i) != family]
    assert not wrong
    assert len(found) == len(wanted)


def test_wrapped_notice_has_one_row(spark):
    rng = random.Random(4)
    found = _families(spark, [MIT, GPL, f"{GPL}\n\n{GPL}", *("\n".join(_prose(rng, 5)) for _ in range(100))])
    assert found == {(0, 2, "mit"), (1, 0, "gpl"), (2, 0, "gpl"), (2, 4, "gpl")}
