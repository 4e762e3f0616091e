import random

from liqscope.llm import license_scan
from liqscope.llm.license_texts import LICENSES
from tests.llm.rows import DOCS, documents, sentence


def test_every_wording_is_found_where_it_stands(spark):
    rng = random.Random(1)
    texts, truth = [None, "", "all rights", sentence(rng, 500)], {}
    for name, wording in LICENSES.items():
        head = sentence(rng, rng.randint(0, 300)) + " é\n"
        truth[len(texts)] = (name, len(head), wording.strip().rstrip('.)"'))
        texts.append(head + "\n# ".join(wording.strip().split("\n")).upper() + "\n" + sentence(rng, 100))
    rows = license_scan.scan(documents(spark, texts)).collect()
    assert {r.id: (r.license, r.start) for r in rows} == {i: (n, at) for i, (n, at, _) in truth.items()}
    assert len(rows) == len(truth) and all(r.coverage == 1 for r in rows)
    for r in rows:
        assert texts[r.id][r.start:r.stop].split()[-1].lower() == truth[r.id][2].split()[-1].lower()


def test_edited_and_repeated_wordings(spark):
    rng = random.Random(2)
    words = LICENSES["MIT"].split()
    for i in range(7, len(words), 15):
        words[i] = "changed"
    words[40:40] = ["some", "more", "words"]
    texts = [" ".join(words), "All of it. " + "Released under the MIT License. " * 50,
             "This work is licensed under the GNU General Public License, version 9", " ".join(words[:60]), sentence(rng, 30)]
    rows = license_scan.scan(documents(spark, texts)).collect()
    edited = [r for r in rows if r.id == 0]
    assert [r.license for r in edited] == ["MIT"] and 0.9 < edited[0].coverage < 1
    assert sum(r.id == 1 for r in rows) == 50
    assert not [r for r in rows if r.id > 1]  # another version, or too small a part


def test_whole_licences_and_single_lines(spark):
    gpl = LICENSES["GPL-2.0 text"].replace("51 Franklin Street", "59 Temple Place")
    texts = ["A page.\nAll rights reserved.\nMore", gpl, LICENSES["BSD-3-Clause"].replace("REGENTS", "COPYRIGHT HOLDERS"),
             "all rights are reserved"]
    rows = license_scan.scan(documents(spark, texts)).collect()
    assert sorted((r.id, r.license) for r in rows) == [(0, "All rights reserved line"), (1, "GPL-2.0 text"), (2, "BSD-3-Clause")]


def test_own_templates_and_empty_table(spark):
    docs = documents(spark, ["x a b c d e f y", "nothing"])
    found = license_scan.scan(docs.withColumn("license", docs.lang), {"letters": "A b c d e f", "blank": ""}).collect()
    assert [(r.id, r.license, r.start, r.stop) for r in found] == [(0, "letters", 2, 13)]
    assert license_scan.scan(spark.createDataFrame([], DOCS)).count() == 0
