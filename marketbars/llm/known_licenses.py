"""Default reference data for license scans, keyed by SPDX identifier."""

import json
import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.runtime import union_all

# Spelling variants that do not change a license, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# The phrases before and after each mention of the copyright holder in a license text.
COPYRIGHT_HOLDER_DELIMITERS = {
    "neither the name of": "nor the names of",
    "software is provided by": "as is",
    "no event shall": "be liable",
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each license family to its versions and the aliases used in notices.
_LICENSE_FAMILIES = {
    "AGPL": (("3.0",), ("GNU Affero General Public License", "GNU AGPL")),
    "Apache": (("1.1", "2.0"), ("Apache License", "Apache Software License")),
    "BSD-2-Clause": ((), ("2-Clause BSD", "Simplified BSD")),
    "BSD-3-Clause": ((), ("3-Clause BSD", "New BSD")),
    "BSL": (("1.0",), ("Boost Software License",)),
    "CC-BY": (("3.0", "4.0"), ("Creative Commons Attribution",)),
    "CC-BY-NC": (("3.0", "4.0"), ("Creative Commons Attribution-NonCommercial",)),
    "CC-BY-NC-SA": (
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike",),
    ),
    "CC-BY-ND": (("3.0", "4.0"), ("Creative Commons Attribution-NoDerivatives",)),
    "CC-BY-SA": (("3.0", "4.0"), ("Creative Commons Attribution-ShareAlike",)),
    "CC0": (("1.0",), ("Creative Commons Zero",)),
    "EPL": (("1.0", "2.0"), ("Eclipse Public License",)),
    "GPL": (("2.0", "3.0"), ("GNU General Public License", "GNU GPL")),
    "ISC": ((), ()),
    "LGPL": (("2.1", "3.0"), ("GNU Lesser General Public License", "GNU LGPL")),
    "MIT": ((), ()),
    "MPL": (("1.1", "2.0"), ("Mozilla Public License",)),
    "Unlicense": ((), ()),
}

# A one-line notice is one phrase from each of these tuples, followed by a license name.
_NOTICE_PREFIXES = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under"),
    ("", "the", "the terms of the"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_NO_ENDORSEMENT_BY_AUTHOR = """
3. The name of the author may not be used to endorse or promote products derived from this software
without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

# Full texts of the short licenses and standard file headers of the long ones.
LICENSE_TEXTS = (
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", _APACHE_GRANT + _APACHE_DISCLAIMER),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT_BY_AUTHOR + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("GPL-2.0-or-later", _GPL_GRANT.format(2)),
    ("GPL-3.0-or-later", _GPL_GRANT.format(3)),
    ("ISC", _ISC),
    ("MIT", _MIT),
)
# Optional headings that may precede a full license text.
_HEADINGS = ("", "{0} License", "The {0} License", "The {0} License ({0})")

# Output of ``licenses.compute_license_digests`` for the published texts of the long licenses. A second
# digest covers the text up to "END OF TERMS AND CONDITIONS", without the "how to apply" appendix.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    ("GFDL-1.2", "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de"),
    ("GFDL-1.3", "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723"),
    ("GPL-1.0", "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49"),
    ("GPL-1.0", "84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1"),
    ("GPL-2.0", "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f"),
    ("GPL-2.0", "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119"),
    ("GPL-3.0", "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004"),
    ("GPL-3.0", "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d"),
    ("LGPL-2.0", "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62"),
    ("LGPL-2.0", "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93"),
    ("LGPL-2.1", "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb"),
    ("LGPL-2.1", "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "90ce8e1de72be68222d3db3d1dbfcbb01d60b78240cba0ff2820298c4f177fb9"),
    ("MPL-2.0", "587e4f5477ae060cc4e54ab6063bb2e9c4f8d27e0bc521a20e8f9694d24fc6bc"),
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return rows pairing a ``license`` with a reference ``text``, or the ``digest`` of a long text."""
    texts = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for (spdx_id, text), heading, rights_notice in product(
        LICENSE_TEXTS, _HEADINGS, ("", "All rights reserved.")
    ):
        # Add an unnumbered variant: clauses may use bullets, which are stripped as punctuation.
        for variant in sorted({text, re.sub(r"(?m)^\d\. ", "", text)}):
            texts.append(
                (spdx_id, f"{heading.format(spdx_id)}\n{rights_notice}\n{variant}")
            )

    prefixes = [
        "SPDX-License-Identifier:",
        "License:",
        *map(" ".join, product(*_NOTICE_PREFIXES)),
    ]
    notices = _create_literal_df(spark, _list_license_aliases()).withColumn(
        "lead_in", F.explode(F.lit(prefixes))
    )
    notices = notices.select(
        "license", F.concat_ws(" ", "lead_in", "text").alias("text")
    )
    digests = _create_literal_df(spark, LONG_TEXT_DIGESTS).toDF("license", "digest")
    return union_all([_create_literal_df(spark, texts), notices, digests])


def _list_license_aliases() -> list[tuple[str, str]]:
    """Return all (SPDX id, alias) pairs, with aliases such as "GNU GPL v3" or "Apache 2.0 License"."""
    alias_pairs = []
    for family, (versions, aliases) in _LICENSE_FAMILIES.items():
        version_variants = [] if versions else [(family, "")]
        for version, prefix in product(versions, ("", "v", "version")):
            numbers = {version, version.removesuffix(".0")}
            version_variants += [
                (f"{family}-{version}", f"{prefix} {number}")
                for number in sorted(numbers)
            ]
        suffixes = ["", "License"] + ["International License"] * family.startswith(
            "CC-"
        )
        for alias, (spdx_id, version), suffix in product(
            (family, *aliases), version_variants, suffixes
        ):
            alias_pairs.append((spdx_id, f"{alias} {version} {suffix}"))
    return alias_pairs


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a single literal in the query plan, so no Python worker is needed."""
    pairs = F.explode(
        F.from_json(F.lit(json.dumps(rows)), "ARRAY<ARRAY<STRING>>")
    ).alias("pair")
    pairs_df = spark.range(1, numPartitions=1).select(pairs)
    return pairs_df.selectExpr("pair[0] AS license", "pair[1] AS text")
