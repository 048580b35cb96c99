"""Reference implementations for corpus statistics and text search."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

from tests.builders import edit_distance
from tests.builders import plain_tokens as tokens
from tests.plain.rules import (
    distinct_posts,
    first,
    group_by_key,
    extract_ngrams,
    parse_numbered_lines,
)


def _count_terms(lines):
    term_counts = {
        row.line_id: Counter(tokens(row.line)) for row in lines if tokens(row.line)
    }
    return term_counts, Counter(
        term for terms in term_counts.values() for term in terms
    )


def _documents(titles):
    terms_by_doc = group_by_key(
        (doc_id, term) for doc_id, text in titles for term in tokens(text)
    )
    return {doc_id: set(terms) for doc_id, terms in terms_by_doc.items()}


def _matches_query(search, terms):
    query_terms = set(tokens(search.query_text))
    return (
        query_terms
        and query_terms <= terms
        and terms.isdisjoint(tokens(search.exclude_text))
    )


def term_occurrences(abstract_lines):
    _, doc_freq = _count_terms(abstract_lines)
    counts = Counter(term for row in abstract_lines for term in tokens(row.line))
    cumulative_count = 0
    for rank, term in first(None, counts, lambda term: (-counts[term], term)):
        cumulative_count += counts[term]
        yield term, counts[term], doc_freq[
            term
        ], rank, cumulative_count / counts.total()


def tfidf_keywords(abstract_lines):
    term_counts, doc_freq = _count_terms(abstract_lines)
    for line_id, terms in term_counts.items():
        weights = [
            (term, n * math.log(len(term_counts) / doc_freq[term]))
            for term, n in terms.items()
        ]
        for rank, keyword in first(
            5, weights, lambda pair: (-round(pair[1], 6), pair[0])
        ):
            yield line_id, rank, *keyword


def stop_words_by_language(documents):
    tokenized = (
        ("unknown" if row.lang is None else row.lang, set(tokens(row.text)))
        for row in documents
    )
    for lang, term_sets in group_by_key(pair for pair in tokenized if pair[1]).items():
        for term, n in Counter(term for terms in term_sets for term in terms).items():
            if 5 * n > len(term_sets):
                yield lang, term, n, n / len(term_sets)


def frequent_term_sets(title_lines):
    baskets = {tuple(sorted(set(tokens(row.line)))) for row in title_lines} - {()}
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(2, len(basket) + 1)
        for itemset in combinations(basket, n)
    )
    return [
        (" ".join(itemset), len(itemset), n)
        for itemset, n in counts.items()
        if n >= max(10, len(baskets) / 100)
    ]


def ngram_spectrum(abstract_lines):
    counts = Counter(
        ngram for row in abstract_lines for ngram in extract_ngrams(row.line)
    )
    spectrum = Counter((n, freq) for (n, _), freq in counts.items())
    for (n, freq), n_ngrams in spectrum.items():
        yield n, freq, n_ngrams, sum(
            count
            for (size, other_freq), count in spectrum.items()
            if size == n and other_freq >= freq
        )


def bigram_collocations(abstract_lines):
    bigrams = [pair for row in abstract_lines for pair in pairwise(tokens(row.line))]
    left_counts = Counter(a for a, _ in bigrams)
    right_counts = Counter(b for _, b in bigrams)
    for (a, b), n in Counter(bigrams).items():
        if n >= 5 and n * len(bigrams) > 8 * left_counts[a] * right_counts[b]:
            yield a, b, n, math.log2(
                n * len(bigrams) / (left_counts[a] * right_counts[b])
            )


def ngram_continuations(abstract_lines):
    continuations = group_by_key(
        ngram.rsplit(" ", 1)
        for row in abstract_lines
        for _, ngram in extract_ngrams(row.line)
    )
    for context, terms in continuations.items():
        if len(terms) > 3:
            for rank, (term, n) in first(
                3, Counter(terms).items(), lambda pair: (-pair[1], pair[0])
            ):
                yield context, rank, term, n, n / len(terms)


def ngram_trends(forum_posts):
    occurrences = [
        (
            date(post.created_at.year, (post.created_at.month - 1) // 3 * 3 + 1, 1),
            *ngram,
        )
        for post in distinct_posts(forum_posts, "title")
        for ngram in extract_ngrams(post.title)
    ]
    ngram_totals = Counter(row[2] for row in occurrences)
    quarter_totals = Counter(row[:2] for row in occurrences)
    for (quarter, size, ngram), n in Counter(occurrences).items():
        if ngram_totals[ngram] > 3:
            yield ngram, quarter, n, n / quarter_totals[quarter, size]


def term_dictionary(numbered_titles):
    doc_freq = Counter(
        term
        for terms in _documents(parse_numbered_lines(numbered_titles)).values()
        for term in terms
    )
    offset = 0
    for term_id, term in enumerate(sorted(doc_freq), 1):
        yield term, doc_freq[term], term_id, offset
        offset += doc_freq[term]


def positional_index(abstract_lines):
    for row in abstract_lines:
        for term, positions in group_by_key(
            (term, str(pos)) for pos, term in enumerate(tokens(row.line), 1)
        ).items():
            yield term, row.line_id, len(positions), ",".join(positions)


def batch_word_search(numbered_titles, search_queries):
    for search in search_queries:
        words = set((search.query_text or "").upper().split(" ")) - {""}
        hits = Counter(
            doc_id
            for doc_id, text in parse_numbered_lines(numbered_titles)
            if words & set(text.upper().split(" "))
        )
        yield from ((search.query_id, *hit) for hit in hits.items())


def boolean_search(numbered_titles, search_queries):
    documents = _documents(parse_numbered_lines(numbered_titles)).items()
    return [
        (s.query_id, doc_id)
        for s in search_queries
        for doc_id, terms in documents
        if _matches_query(s, terms)
    ]


def phrase_search(abstract_lines, search_queries):
    for row in abstract_lines:
        line_tokens = tokens(row.line)
        for search in search_queries:
            phrase = tokens(search.query_text)
            if starts := [
                i
                for i in range(len(line_tokens))
                if phrase and line_tokens[i : i + len(phrase)] == phrase
            ]:
                snippet = " ".join(
                    line_tokens[max(0, starts[0] - 3) : starts[0] + len(phrase) + 3]
                )
                yield search.query_id, row.line_id, len(starts), starts[0] + 1, snippet


def proximity_search(abstract_lines, search_queries):
    for row in abstract_lines:
        line_tokens = tokens(row.line)
        for search in search_queries:
            query_terms = set(tokens(search.query_text))
            spans = range(1, len(query_terms) + 6)
            windows = (
                (n, i + 1)
                for n in spans
                for i in range(len(line_tokens))
                if query_terms <= set(line_tokens[i : i + n])
            )
            if query_terms and (shortest := next(windows, None)):
                yield search.query_id, row.line_id, *shortest


def search_completions(numbered_titles, search_queries):
    documents = _documents(parse_numbered_lines(numbered_titles)).values()
    vocabulary = {
        term
        for term, n in Counter(term for terms in documents for term in terms).items()
        if n > 3
    }
    for search in search_queries:
        *context, last_term = tokens(search.query_text) or [""]
        counts = Counter(
            term
            for terms in documents
            if set(context) <= terms & vocabulary
            for term in terms & vocabulary
        )
        for prefix in (last_term[: i + 1] for i in range(len(last_term))):
            candidates = [pair for pair in counts.items() if pair[0].startswith(prefix)]
            for rank, completion in first(
                5, candidates, lambda pair: (-pair[1], pair[0])
            ):
                yield search.query_id, prefix, rank, *completion


def ranked_search(abstract_lines, search_queries):
    term_counts, doc_freq = _count_terms(abstract_lines)
    total_tokens = sum(terms.total() for terms in term_counts.values())

    def compute_bm25(term, terms):
        idf = math.log(
            1 + (len(term_counts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * terms[term]
            / (
                terms[term]
                + 1.2 * (0.25 + 0.75 * terms.total() * len(term_counts) / total_tokens)
            )
        )

    for search in search_queries:
        query_terms = set(tokens(search.query_text))
        scores = [
            (i, sum(compute_bm25(t, terms) for t in query_terms))
            for i, terms in term_counts.items()
            if query_terms & terms.keys()
        ]
        for rank, hit in first(10, scores, lambda pair: (-round(pair[1], 6), pair[0])):
            yield search.query_id, rank, *hit


def spelling_suggestions(abstract_lines, search_queries):
    vocabulary = {
        term: n for term, n in _count_terms(abstract_lines)[1].items() if n > 3
    }
    for word in {
        word for search in search_queries for word in tokens(search.query_text)
    } - vocabulary.keys():
        candidates = [
            (term, distance, n)
            for term, n in vocabulary.items()
            if (distance := edit_distance(word, term)) <= 2
        ]
        for rank, suggestion in first(
            3, candidates, lambda row: (row[1], -row[2], row[0])
        ):
            yield word, rank, *suggestion


def stream_document_frequency(title_lines):
    timestamps_by_term = group_by_key(
        (term, row.received_at) for row in title_lines for term in set(tokens(row.line))
    )
    return [
        (term, len(timestamps), min(timestamps), max(timestamps))
        for term, timestamps in timestamps_by_term.items()
    ]


def stream_search_alerts(numbered_titles, search_queries):
    titles = [
        (doc_id, set(tokens(text)))
        for doc_id, text in parse_numbered_lines(numbered_titles)
    ]
    return {
        (s.query_id, doc_id)
        for s in search_queries
        for doc_id, terms in titles
        if _matches_query(s, terms)
    }


def stream_inverted_index(numbered_titles):
    documents = _documents(
        (doc_id, text.split(":")[0])
        for doc_id, text in parse_numbered_lines(numbered_titles)
    )
    postings = group_by_key(
        (term, doc_id) for doc_id, terms in documents.items() for term in terms
    )
    return [
        (term, doc_id)
        for term, ids in postings.items()
        if len(ids) > 3
        for doc_id in ids
    ]


def stream_windowed_ngrams(title_lines):
    counts, epoch = Counter(), date(1970, 1, 1)
    for row in title_lines:
        slide_index = (row.received_at.date() - epoch).days // 14
        window_starts = epoch + timedelta(14 * slide_index), epoch + timedelta(
            14 * (slide_index - 1)
        )
        counts.update(
            (start, ngram)
            for start in window_starts
            for _, ngram in extract_ngrams(row.line)
        )
    return [(*key, n) for key, n in counts.items() if n > 3]
