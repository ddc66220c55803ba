import random
from collections import Counter, defaultdict

import pytest

from offerlake.llm import divergence
from offerlake.llm.divergence import DivergenceAudit
from offerlake.llm.words import LETTERS
from tests.llm.corpora import EDGE_CASE_ROWS, prose, with_conflicting_columns, tokenize
from tests.support import sort_rows, rows

DOCUMENTS_SCHEMA = "lang string, source string, text string"


def f(p, q):
    return (p - q) ** 2 // q


def brute_force_divergence(docs, audit):
    """Yield the expected report rows from each group's full smoothed term distribution."""
    by_language = defaultdict(lambda: defaultdict(list))
    for lang, source, text in docs:
        by_language[lang or ""][source or ""].append(tokenize(text, LETTERS))

    def compute_shares(texts, vocab):
        counts = Counter(term for text in texts for term in text if term in vocab)
        total = counts.total() + audit.smoothing * len(vocab)
        return {
            t: 1 + audit.scale * (counts[t] + audit.smoothing) // total for t in vocab
        }, counts

    for lang, sources in by_language.items():
        texts = [text for group in sources.values() for text in group]
        doc_freqs = Counter(term for text in texts for term in set(text))
        vocab = {
            term for term, count in doc_freqs.items() if count >= audit.min_documents
        }
        overall, _ = compute_shares(texts, vocab)
        source_stats = {
            source: compute_shares(group, vocab) for source, group in sources.items()
        }
        for source, (p, counts) in source_stats.items():
            other_sources = [
                (name, q) for name, (q, _) in source_stats.items() if name != source
            ]
            overrepresented = [term for term in counts if p[term] > overall[term]]
            parts = {
                "pair": {
                    name: sum(f(p[t], q[t]) for t in vocab) for name, q in other_sources
                },
                "term": {term: f(p[term], overall[term]) for term in overrepresented},
            }
            for part, scores in parts.items():
                ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
                for rank, item in enumerate(ranked, 1):
                    if part == "pair" or rank <= audit.top_terms:
                        yield lang, source, part, item, scores[item], rank


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceAudit(),
        DivergenceAudit(min_documents=1, top_terms=7, smoothing=2, scale=5_000),
    ],
)
def test_report_matches_brute_force(build, monkeypatch, audit):
    for setting in ("_SOURCES_PER_SALT", "_BROADCAST_ROWS", "_COUNTED_BYTES"):
        monkeypatch.setattr(divergence, setting, audit.top_terms)
    rng = random.Random(1)
    langs = ["en", "en", "pl", "", None]
    sources = ["big"] * 4 + ["a", "B", "ż", "", None]
    docs = [
        (rng.choice(langs), rng.choice(sources), prose(rng, n % 90)) for n in range(700)
    ]
    # The last two of these terms and sources would sort in the opposite order in UTF-16.
    docs += [("en", source, "Tie1tied ﬁ 😀 " * 9) for source in "tﬁ😀" * 3]
    docs += [("en", "odd", text) for _, text in EDGE_CASE_ROWS]
    docs += [("en", "wordless", "1 2 3"), ("rare", "a", "once"), ("rare", "b", None)]
    docs += [("alone", "a", ""), ("pl", "long", prose(rng, 200_000))]
    report_df = audit.report(
        with_conflicting_columns(build.frame(DOCUMENTS_SCHEMA, docs).repartition(3))
    )
    expected = sort_rows(brute_force_divergence(docs, audit))
    assert rows(report_df) == expected
    assert (
        max(rank for _, _, part, _, _, rank in expected if part == "term")
        == audit.top_terms
    )


def test_shares_are_exact_for_counts_in_the_trillions(build):
    count, total = 7 * 10**12, 21 * 10**12 + 4
    counts_df = build.frame("n long, total long", [(count, total), (count + 1, total)])
    assert rows(
        counts_df.select(DivergenceAudit(scale=999_999_999)._share("n", "total"))
    ) == [
        (333_333_333,),
        (333_333_334,),
    ]


def test_empty_input_returns_no_rows(build):
    assert DivergenceAudit().report(build.frame(DOCUMENTS_SCHEMA, [])).isEmpty()
