"""Document operators against brute force: quality counts, near duplicates, fingerprints, licences."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import bktree, licenses, lzprints, quality, simhash, surrogates

xxhash = pytest.importorskip("xxhash")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts(docs, texts, no_docs):
    for row in quality.judge(docs).collect():
        text = texts[row.doc_id]
        ws, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(ws[i:i + 8]) for i in range(len(ws) - 7))
        again = {j for i in range(len(ws) - 7) if seen[tuple(ws[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(ws), sum(map(len, ws)), len(lines) - len(set(lines)), len(again))
        assert row.row == "extra"
    assert quality.judge(no_docs).count() == 0


def test_lines_are_cleaned_before_the_verdict(spark):
    prose = "\n".join(f"Sentence number {i} tells one more plain thing." for i in range(8))
    menu = "\n".join("Home | News | Sports | About | Contact" for _ in range(12))
    rows = {r.doc_id: r for r in quality.judge(spark.createDataFrame(
        [(1, prose), (2, prose + "\nAll rights reserved."), (3, prose[:60] + "\n" + menu)], "doc_id long, text string")).collect()}
    assert rows[1].kept and rows[1].clean_text == prose
    assert rows[2].kept and rows[2].clean_text == prose
    assert not rows[3].kept


def test_clean_lines_with_emphasis_or_other_scripts_stay(spark):
    # The last three lines are noise made up for the test.
    lines = ["Click **Save** to store the file.", "What?? Nobody knew.", "**Note:** use **both keys** here.", "यह एक वाक्य है।",
             "یہ ایک جملہ ہے۔", "كيف حالك اليوم؟", "Սա պարզ նախադասություն է։", "ይህ ቀላል ዓረፍተ ነገር ነው።", "នេះជាប្រយោគសាមញ្ញ។",
             "นี่คือประโยคธรรมดา", "- two fresh eggs and some milk", "Buy$$ now## it is cheap.", "a&&& b*** c.", "- About us"]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r.doc_id for r in quality.clean_lines(rows).collect() if r.clean_text}
    assert kept == set(range(11))


def _print(text: str) -> int:
    ws = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(ws[i:i + 4]) for i in range(max(1, len(ws) - 3))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates(docs, texts, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _print(t) for i, t in texts.items()}
    assert {i: r["print"] % 2**64 for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == _groups(prints, 4)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_across_cells_connect_what_lies_within_the_radius(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-2**62, 2**62, 6)
    flips = [sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 6), replace=False)) for _ in range(240)]
    prints = sorted({int(centres[i % 6]) ^ f for i, f in enumerate(flips)})
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    group = {p: p for p in prints}
    links = [(r.a, r.b) for r in simhash.print_links(table, 4, cell_prints=15).collect()]
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    unsigned = dict(enumerate(p % 2**64 for p in prints))
    expected = {prints[i]: prints[g] for i, g in _groups(unsigned, 4).items()}
    assert Counter(map(frozenset, _classes(group))) == Counter(map(frozenset, _classes(expected)))


def _classes(group: dict) -> list[set]:
    classes: dict = {}
    for member, name in group.items():
        classes.setdefault(name, set()).add(member)
    return list(classes.values())


def test_tree_search_finds_every_neighbour():
    rng = np.random.default_rng(9)
    prints = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    roots = np.zeros(len(prints), np.int64)
    queries = np.arange(len(prints))
    found = set(zip(*map(np.ndarray.tolist, bktree.search(prints, *bktree.build(prints, roots), queries, roots, 2))))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    assert found == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))) if i != j}


def test_phrases_are_those_of_a_plain_parse(texts):
    for text in list(texts.values()) + ["abracadabra " * 9]:
        data, expected, start = text.encode()[:4000], set(), 0
        for end in range(1, len(data) + 1):
            if data[start:end] not in expected:
                expected.add(data[start:end])
                start = end
        found, _ = lzprints.phrases(data, set())
        assert len(found) == len(expected) and set(found) == expected


def test_likeness_counts_the_smallest_hashes_of_both():
    rng = np.random.default_rng(2)
    for a, b in ((0, 0), (0, 3), (5, 9), (128, 128), (128, 60)):
        x, y = (set(rng.choice(200, n, replace=False).tolist()) for n in (a, b))
        lowest = sorted(x | y)[:lzprints.HASHES]
        expected = sum(h in x & y for h in lowest) / len(lowest) if lowest else 1.0
        assert lzprints.likeness(*("".join(f"{h:08x}" for h in sorted(s)) for s in (x, y))) == expected


def test_fingerprints_follow_edits(docs, texts, no_docs):
    rows = {r.doc_id: r for r in lzprints.compare_edited(docs).collect()}
    order = sorted(texts, reverse=True)
    for key, after in zip(order, order[1:] + order[:1]):
        text, third = texts[key], len(texts[key]) // 3
        edited = text[:len(text) - third] + texts[after][:third]
        row, prints = rows[key], [lzprints.fingerprint(t) for t in (text, edited, texts[after])]
        assert [row.fingerprint, row.edited_fingerprint] == prints[:2]
        assert row.near_edited == lzprints.likeness(prints[0], prints[1])
        assert row.near_next == lzprints.likeness(prints[0], prints[2])
    assert lzprints.compare_edited(no_docs).count() == 0


def test_licences(spark, no_docs):
    filler = "Plain words stand here without any meaning at all. " * 30
    rows = [(1, filler + "Released under the MIT License.\n" + filler),
            (2, "This work is licensed under the GNU General Public License, version 3."), (3, filler), (4, None), (5, ""),
            (6, filler + licenses.TEMPLATES["ISC"][0].replace("all copies", "all versions") + filler)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "GPL-3.0"), (6, "ISC")}
    assert licenses.scan_licenses(no_docs).count() == 0


def test_neighbouring_notices_of_two_licences_both_count(spark):
    bsd = licenses.TEMPLATES["BSD"][0].replace("met: Redistributions", "met: 1. Redistributions")
    gpl2, gpl3 = licenses.TEMPLATES["GPL-2.0"][1], licenses.TEMPLATES["GPL-3.0"][1]
    far = " Plain words stand here without any meaning at all." * 60
    rows = [(1, bsd + " Alternatively: " + gpl2), (2, gpl3), (3, gpl3 + far + gpl3)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "BSD"), (1, "GPL-2.0"), (2, "GPL-3.0"), (3, "GPL-3.0")]


def test_common_licences_and_spdx_lines(spark):
    texts = {
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.": {"LGPL-2.1"},
        "Frob is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.": {"AGPL-3.0"},
        "Licensed under the Apache License 2.0.": {"Apache-2.0"},
        "The code is distributed under the GNU GPL v2.": {"GPL-2.0"},
        "This article is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": {"CC-BY-NC-3.0"},
        "one two\n// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR mit\nint x;": {"GPL-2.0", "MIT"},
        "# SPDX-License-Identifier: OFL-1.1 */": {"OFL-1.1"},
        "The GNU General Public License is a licence. This text isn't licensed under the Apache rules.": set(),
    }
    rows = list(enumerate(texts))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {t: {r.license for r in found if r.doc_id == i} for i, t in rows} == texts
    assert {r["at"] for r in found if r.doc_id == 5} == {2}


# The addresses, numbers and keys below are made up for the test.
PRIVATE = ["ann.lee@mail.test.org", "+1 (389) 555-5010", "4111 1111 1111 1111", "5927243074273351", "169.122.221.182",
           "04dbebab91ab85687d33eeaaf9ac699e1188f962", "Mr. John Smith", "Mrs. Anna Jones"]


def test_surrogates(spark, docs, texts, no_docs):
    rows = [(i, f"See {p}, again {p}; 2018-01-02 and 3.14 stay.") for i, p in enumerate(PRIVATE)]
    rows += [(90, " and ".join(PRIVATE)), (91, None)]
    out = {r.doc_id: r for r in surrogates.replace_entities(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    new = []
    for i, entity in enumerate(PRIVATE):
        first, second = re.fullmatch(r"See (.*), again (.*); 2018-01-02 and 3.14 stay\.", out[i].text).groups()
        assert first == second != entity and out[i].n_entities == 2
        new.append(first)
    assert len(set(new)) == len(PRIVATE) and out[90].text == " and ".join(new)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[1]) and re.fullmatch("[0-9a-f]{40}", new[5])
    assert new[6].startswith("Mr. ") and new[7].startswith("Mrs. ") and out[91].text is None
    clean = {r.doc_id: (r.text or "", r.n_entities) for r in surrogates.replace_entities(docs, "key").collect()}
    assert clean == {i: (t, 0) for i, t in texts.items()}
    assert surrogates.replace_entities(no_docs, "key").count() == 0


def test_many_short_secrets_stay_apart(spark):
    # Passwords and tokens made up for the test.
    secrets = [f"{i * 7919 % 10**8:08d}" for i in range(20_000)] + [f"_______{c}" for c in "0123456789"]
    secrets += [f"{'_' * i}-{'_' * (9 - i)}a1" for i in range(9)] + ["abcdef1g", "abcdef12", "ABCDEF1g", "Zebra-77"]
    rows = [(i, f"token: {s} end") for i, s in enumerate(secrets)] + [(-1, "Password:________(8-20 characters)")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert surrogates.collisions(surrogates.find_entities(table), "key/0").isEmpty()
    out = {r.doc_id: r.text for r in surrogates.replace_entities(table, "key").collect()}
    assert out[-1] == rows[-1][1]
    new = [out[i].removeprefix("token: ").removesuffix(" end") for i in range(len(secrets))]
    form = lambda s: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", s)))
    assert len(set(new)) == len(secrets) and all(a != b and form(a) == form(b) for a, b in zip(secrets, new))


def test_common_formats_are_found(spark):
    # Numbers and addresses made up for the test.
    same = ["(555)123-4567", "5551234567", "555-123-4567"]
    others = ["030 12345678", "020 7946 0958", "01 23 45 67 89", "3782 822463 10005", "2001:db8:0:1:1:1:1:1"]
    notations = ["fe80::1:2a", "FE80:0:0:0:0:0:1:2A"]
    stay = ["1700000000", "3.5551234567", "01-02-2018 12:30", "01.02.2018", "std::cafe", "12:30:45", "00:1a:2b:3c:4d:5e"]
    rows = list(enumerate(same + others + notations + stay))
    out = [r.text for r in surrogates.replace_entities(spark.createDataFrame(
        [(i, f"at {t} now") for i, t in rows], "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    out = [t.removeprefix("at ").removesuffix(" now") for t in out]
    assert len({re.sub(r"\D", "", t) for t in out[:3]}) == 1 and out[8] == out[9] and out[-len(stay):] == stay
    form = lambda t: re.sub(r"\d", "0", t)
    assert all(a != t and form(a) == form(t) for a, (_, t) in zip(out[:7], rows))
    assert re.fullmatch("2001(:[0-9a-f]{4}){7}", out[7]) and re.fullmatch("fe80(:[0-9a-f]{4}){7}", out[8])


def test_names_are_replaced_wherever_they_are_mentioned(spark):
    # People made up for the test.
    text = "Mr. John Smith came. Smith's dog and John left; SMITH said so to Dr. Jane Roe. MR. SMITH met Prof. Dr. Roe. MS Word"
    out = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first().text
    john, smith, jane, roe = re.match(
        r"Mr\. (\S+) (\S+) came\. .* to Dr\. (\S+) (\S+)\. MR", out).groups()
    assert not {john, smith, jane, roe} & {"John", "Smith", "Jane", "Roe"}
    assert out == (f"Mr. {john} {smith} came. {smith}'s dog and {john} left; {smith.upper()} said so to Dr. {jane} {roe}. "
                   f"MR. {smith.upper()} met Prof. Dr. {roe}. MS Word")


def _replaced(spark, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_entities(rows, "key").orderBy("doc_id").collect()]


def test_words_and_addresses_of_any_length(spark):
    # Names, addresses and keys made up for the test.
    long_name, long_key = "A" + "b" * 100_000, "0f" * 10_000
    out = _replaced(spark, [f"Mr. {long_name} came.", "me@" + "a." * 20_000 + "com", f"key {long_key} end", "Dr. " * 5_000 + "Roe",
                            "a." * 50_000, "Mr. O" + "'Neil" * 5_000, "x" * 100_000 + "@" + "y" * 100_000 + ".org"])
    assert long_name not in out[0] and out[0].startswith("Mr. ") and out[0].endswith(" came.")
    assert re.fullmatch("key [0-9a-f]{20000} end", out[2]) and long_key not in out[2]
    assert "Roe" not in out[3] and out[4] == "a." * 50_000


def test_names_keep_their_script_and_accounts_their_country(spark):
    # People and a bank account made up for the test.
    account = "DE89 3704 0044 0532 0130 00"
    out = _replaced(spark, ["Mr. Иван Петров", "Mr. John Roe", "Mrs. John Roe", account, account.replace(" ", ""),
                            "4000 1234 5678 9010 123"])
    assert re.fullmatch(r"Mr\. [А-Я][а-я]+ [А-Я][а-я]+", out[0])
    assert re.fullmatch(r"Mr\. [A-Z][a-z]+ [A-Z][a-z]+", out[1])
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", out[3]) and out[3].replace(" ", "") == out[4] != account.replace(" ", "")
    moved = out[4][4:] + out[4][:4]
    assert int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    assert re.fullmatch(r"4\d{3}( \d{4}){3} \d{3}", out[5]) and out[5] != "4000 1234 5678 9010 123"
