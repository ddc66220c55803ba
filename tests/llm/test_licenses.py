import random
from itertools import combinations

from offerlake.llm.licenses import LicenseNotice, with_license_notices
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def brute_force_notice_matches(text, notice):
    words, covered = text.split(), set()
    candidates = sorted(
        (edit_distance(" ".join(words[start:stop]), notice.phrase), start, stop)
        for start, stop in combinations(range(len(words) + 1), 2)
    )
    for edits, start, stop in candidates:
        if (
            edits == 0
            or edits <= notice.max_edits
            and covered.isdisjoint(range(start, stop))
        ):
            covered |= set(range(start, stop))
            yield start, notice.phrase, edits, " ".join(words[start:stop])


def test_detected_notices_match_brute_force(build):
    rng = random.Random(1)
    notices = [
        LicenseNotice("ab ab", "x", 0),
        LicenseNotice("aéb ba", "y", 1),
        LicenseNotice("abba é bab", "z", 3),
    ]
    texts = ["".join(rng.choices("aabbé  ", k=rng.randrange(40))) for _ in range(600)]
    results = with_license_notices(
        documents(build, enumerate(texts)), notices
    ).collect()
    for row in results:
        expected = sorted(
            match
            for notice in notices
            for match in brute_force_notice_matches(row.text, notice)
        )
        snippets = (" ".join(row.text[n.start : n.end].split()) for n in row.notices)
        assert [
            (n.word, n.phrase, n.edits, s) for n, s in zip(row.notices, snippets)
        ] == expected
    assert {notice.edits for row in results for notice in row.notices} == {0, 1, 2, 3}


def test_detects_notices_despite_case_punctuation_and_typos(build):
    # The misspellings are made up for the test.
    long_text = prose(random.Random(2), 200_000)
    texts = [
        (1, "😀 the MIT-Licence."),
        (2, "GNU  Genral\nPublik License"),
        (3, f"{long_text} (CC BY-SA)"),
        (4, "submit license, acc by"),
    ]
    results = with_license_notices(documents(build, texts + EDGE_CASE_ROWS)).collect()
    assert len(results) == len(texts + EDGE_CASE_ROWS)
    assert {row.n_words for row in results if not (row.text or "").strip()} == {0}
    assert sorted(
        (row.doc_id, n.word, n.label, row.text[n.start : n.end], n.edits)
        for row in results
        for n in row.notices
    ) == [
        (1, 2, "mit", "MIT-Licence", 1),
        (2, 0, "gpl", "GNU  Genral\nPublik License", 2),
        (3, 200_000, "cc-by", "CC BY", 0),
        (3, 200_000, "cc-by-sa", "CC BY-SA", 0),
    ]
    assert with_license_notices(documents(build, [])).isEmpty()


def test_common_words_do_not_match_short_license_names(build):
    texts = ["A bad license", "your IT license", "a pit license", "the mite license"]
    texts += [
        "a bed licence",
        "our general public license",
        "a BSD licence",
        "MIT Licence",
    ]
    results = (
        with_license_notices(documents(build, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    labels = [[notice.label for notice in row.notices] for row in results]
    assert labels == [[]] * 6 + [["bsd"], ["mit"]]
