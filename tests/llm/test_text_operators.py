"""Corpus operators against brute-force versions and odd rows; all texts are made up for the tests."""

import collections
import os
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import decontamination, packing, quality_rules, simhash, surrogates
from paylens.llm import text as text_helpers

random = np.random.default_rng(3)
VOCABULARY = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(300)]
COLUMNS = "doc_id bigint, text string, n_words string, row int, component_id int"  # with names the operators use


def prose(n, start=0):
    return " ".join(np.random.default_rng(start).choice(VOCABULARY, n))


def docs(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "own", 1, 2) for i, text in zip(ids, texts)], COLUMNS)


ODD = [None, "", " \n\t", "a", "!!!", "x " * 5000]


def test_quality_measures_equal_brute_force(spark):
    base = prose(30)
    texts = [*ODD, base, base + " " + base, "a b\na b\n\nc", "k ## $ " * 9, base.upper(), "é ü\x0bß"]
    got = {r.doc_id: r for r in quality_rules.measure_documents(docs(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(runs)
        covered = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        want = (
            len(words),
            sum(len(word.decode()) for word in words),
            sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)),
            len(covered),
        )
        assert tuple(got[k])[1:6] == want, text
    assert got[6].kept and not got[7].kept and not got[0].kept
    kept = quality_rules.keep_good(docs(spark, texts))
    assert kept.columns == docs(spark, []).columns and {r.doc_id for r in kept.collect()} == {
        k for k, r in got.items() if r.kept
    }
    assert quality_rules.measure_documents(docs(spark, [])).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = prose(400)
    near = [base.replace(word, "zz", 1) for word in VOCABULARY[:40]]
    texts = [*ODD, *near, base, base, *(prose(40, k) for k in range(1, 30))]
    got = simhash.near_duplicates(docs(spark, texts, [None, *range(1, len(texts))])).collect()
    prints = [simhash.fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(k for k in range(1, len(texts)) if group[k] == g) for g in group}
    assert {(r.doc_id, r.component_id) for r in got} == {(k or None, smallest[group[k]]) for k in range(len(texts))}
    assert len({group[k] for k in range(6, 48)}) < 42
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    base = prose(100)
    frame = docs(spark, [base, base, base, prose(100, 5), "b", None], [3, 1, 1, 7, None, 9])
    kept = simhash.keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 7, 9]


def test_ids_decide_only_which_row_of_a_group_stays(spark):
    one, two, three = prose(100), prose(100, 5), prose(100, 6)
    rows = [(1, one), (2, one), (2, two), (4, two), (5, one), (5, three), (None, three), (None, "b"), (None, "b")]
    kept = simhash.keep_one_per_group(docs(spark, [text for _, text in rows], [k for k, _ in rows]))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, one), (2, two), (5, three), (None, "b")}
    assert kept.count() == 4


def test_benchmark_passages_are_found_with_other_values(spark):
    item = "a shop sells 12 apples for 30 euros and each apple weighs 90 grams how much do they weigh"
    changed = item.replace("12", "17").replace("30", "41")
    uneven = "the first of 12 boys met 12 girls by the lake near a hill and sang"
    bench = spark.createDataFrame([(1, item), (2, uneven), (3, None), (4, "too short")], "item_id bigint, text string")
    texts = [
        f"{prose(30)}. {item}. {prose(30, 1)}",
        f"{prose(30)}\n{changed}!! {prose(9)}",
        uneven.replace("12 boys", "13 boys"),  # one value of the item stands for two
        " ".join(item.split()[:9]),
        *ODD,
    ]
    frame = docs(spark, texts, [0, 1, 2, 3, None, *range(5, 10)])
    found = decontamination.contaminated_texts(frame, bench)
    assert sorted((r.item_id, r.changed_values) for r in found.collect()) == [(1, False), (1, True)]
    kept = decontamination.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns and kept.count() == len(texts) - 2
    assert decontamination.drop_contaminated(frame, bench.limit(0)).count() == len(texts)
    assert decontamination.drop_contaminated(docs(spark, []), bench).count() == 0


def test_one_differing_value_discounts_only_its_own_windows(spark):
    long = f"{prose(20)} 12 {prose(20, 1)} 12 {prose(20, 2)}"
    bench = spark.createDataFrame([(1, long), (2, "What is 12 times 12")], "item_id bigint, text string")
    texts = [long.replace("12", "13", 1), f"{prose(9)}. What is 12 times 12?", "What is 12 times 13?"]
    found = decontamination.contaminated_texts(docs(spark, texts), bench)
    assert sorted((r.item_id, r.changed_values) for r in found.collect()) == [(1, True), (2, False)]


def test_verbatim_copies_are_found_in_any_case_and_script(spark):
    items = [
        "in the town of Anna Berg and Otto Krug the sons of Karl Lang met with Emma Wolf in Bonn",
        "12 14 19 23 31 44 58 61",
        "这个城市有多少人住在河边的房子里",
        "name three rivers",
        "river",
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [
        items[0].lower(),
        items[0].upper(),
        items[0].replace(" ", "\n"),
        f"{prose(9)} {items[1]}, {prose(5)}",
        f"你好。{items[2]}?",
        "Name three rivers!",
        "a river and three names",
    ]
    found = decontamination.contaminated_texts(docs(spark, texts), bench)
    assert sorted(r.item_id for r in found.collect()) == [0, 0, 0, 1, 2, 3]


def test_surrogates_keep_kind_identity_and_everything_else(spark):
    texts = [
        "Ask Mrs. Anna Smith or Mr Smith at anna.smith@corp.example.org or +1 (523) 555-1055.",
        "ANNA.SMITH@CORP.EXAMPLE.ORG, 523-555-1055, 10.0.0.1, 4179672074533673 v 1.2",
        " ".join(f"{a}{b}@x.org" for a in "abcdefghij" for b in "klmno"),
        *ODD,
    ]
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs(spark, texts), "test key").collect()}
    first, second, many = rows[0], rows[1], rows[2]
    assert not any(x in first + second for x in ("Smith", "555-1055", "10.0.0.1", "4179672074533673"))
    assert first.split("Mrs. ")[1].split()[1] == first.split("Mr ")[1].split()[0]
    assert first.split(" at ")[1].split()[0].upper() == second.split(",")[0]
    assert first[-9:-1] == second.split(", ")[1][-8:] and second.endswith(" v 1.2")
    assert len(set(many.split())) == 50 and not set(many.split()) & set(texts[2].split())
    assert [rows[k] for k in range(3, 9)] == ODD
    assert surrogates.replace_personal_data(docs(spark, []), "test key").count() == 0


def test_a_name_has_one_surrogate_under_every_title(spark):
    texts = ["Dr. Anna Lee met Mrs. Anna Lee", "Prof. Anna Lee", "Mr. Kim Roe and Mrs. Kim Roe"]
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs(spark, texts), "test key").collect()}
    first, second = rows[0].removeprefix("Dr. ").split(" met Mrs. ")
    assert first == second == rows[1].removeprefix("Prof. ") != "Anna Lee"
    assert len(set(rows[2].removeprefix("Mr. ").split(" and Mrs. "))) == 1


def test_short_names_all_find_a_surrogate(spark):
    names = [first + second for first in "BCDFGHJKLMNPQRSTVWXZ" for second in "aeiou"]
    rows = surrogates.replace_personal_data(docs(spark, [f"Mr. {name}" for name in names]), "test key").collect()
    found = {r.text.removeprefix("Mr. ") for r in rows}
    assert len(found) == len(names) and not found & set(names)


def test_a_surname_keeps_one_surrogate_after_drawing_again(spark):
    # All two-letter names occur, so that "Li" has to draw again.
    names = [first + second for first in "BCDFGHJKLMNPQRSTVWXZ" for second in "aeiou"]
    texts = ["Mrs. Anna Li", "Mr. Li", *(f"Mr. {name}" for name in names)]
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs(spark, texts), "test key").collect()}
    assert rows[0].split()[-1] == rows[1].split()[-1] == rows[2 + names.index("Li")].split()[-1]


def test_names_keep_their_script(spark):
    texts = ["Mr. Παπάς", "Mrs. Мария Иванова", "Mr. Արամ"]
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs(spark, texts), "test key").collect()}
    for k, script in enumerate(("GREEK", "CYRILLIC", "ARMENIAN")):
        letters = "".join(rows[k].split(" ")[1:])
        assert rows[k] != texts[k] and all(script in unicodedata.name(letter) for letter in letters)


def test_surrogates_cover_common_forms(spark):
    # All numbers and keys are made up for the test.
    secrets = [
        "+49 30 1234567", "+4930 1234567", "06 12 34 56 78", "+34 612 345 678", "5551234567", "030 1234567", "3782 822463 10005",
        "078-05-1120", "GB29 NWBK 6016 1331 9268 19", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567:890a",
        "AKIA" + "Q7EXAMPLE2TESTXY", "ghp_" + "aB3dE" * 8, "sk-" + "Zx9Yw" * 6,
    ]
    plain = "On 2024-01-02 at 10:30 version 1.2.3 sold 1,234,567 in 1700000000 s"
    texts = [*secrets, "Mr. John Smith called. Smith said JOHN knows John Smithers", plain]
    frame = docs(spark, texts)
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "test key").collect()}
    for k, secret in enumerate(secrets):
        assert rows[k] != secret and len(rows[k]) == len(secret), secret
        if secret.count(":") > 1:
            assert [c == ":" for c in rows[k]] == [c == ":" for c in secret]
            continue
        assert [c.isdigit() for c in rows[k]] == [c.isdigit() for c in secret]
        assert [c.isupper() for c in rows[k]] == [c.isupper() for c in secret]
    assert rows[0][-7:] == rows[1][-7:] == rows[5][-7:]
    first, last = rows[len(secrets)].removeprefix("Mr. ").split(" called")[0].split()
    assert rows[len(secrets)] == f"Mr. {first} {last} called. {last} said {first.upper()} knows {first} Smithers"
    assert (first, last) != ("John", "Smith") and rows[len(secrets) + 1] == plain
    counts = frame.select(surrogates._mentions(frame["text"]).alias("n")).collect()
    assert [r.n for r in counts] == [1] * len(secrets) + [4, 0]


def test_packing_is_gapless_whole_and_tight(spark):
    tokenizer = packing.read_tokenizer()
    texts = [*ODD, *(prose(int(n), int(n)) for n in random.integers(1, 900, 150)), "it's a, b\x01c \x01"]
    texts += ["Hello, World! (see a), b... É, x,y 5, Ünï; 'tis so!? it's. A.B. \u0130, a,\x0bb"]
    frame = docs(spark, texts).repartition(5)
    rows = packing.pack_documents(frame, tokenizer).collect()
    whole = packing.load_tokenizer(tokenizer)
    want = {}
    for k, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for start in range(0, len(ids), 2048):
            part = ids[start : start + 2048]
            want[k, start // 2048] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 2048
    together = packing.best_fit(np.array([r.length for r in rows])).max() + 1
    assert len(sequences) <= together + frame.rdd.getNumPartitions()
    assert packing.pack_documents(docs(spark, []), tokenizer).count() == 0


def test_tokenizer_folder_is_needed(monkeypatch):
    monkeypatch.delitem(os.environ, "TOKENIZER_DIR", raising=False)
    with pytest.raises(KeyError):
        packing.read_tokenizer()


def test_windows_around_values_are_hashed_with_and_without_them(spark):
    text = "We saw that Anna paid 12 euros for it, then she left at once and went home for 3 days"
    rows = spark.createDataFrame([(text,), ("She paid 12",), ("no values in these seven words here",), ("",), (None,)], "text string")
    spaced = decontamination._spaced(F.col("text"))
    both = F.concat(
        text_helpers.windows(decontamination._words(decontamination._plain(decontamination._marked(spaced))), 5),
        text_helpers.windows(decontamination._words(decontamination._values(spaced)), 5),
    )
    for found, wanted in rows.select(decontamination._hashes(F.col("text"), []), both).collect():
        assert set(found) == set(wanted)
