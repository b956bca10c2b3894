import random
import tracemalloc
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from featureloom.llm import passages as passages_module
from featureloom.llm import queries
from featureloom.llm.chaining import (
    Passage,
    find_maximal_segments,
    find_collinear_chains,
    lcs_word_matches,
)
from featureloom.llm.passages import remove_passages, find_repeated_passages
from featureloom.llm.staging import stage
from tests.builders import read_table
from tests.comparison import assert_has_values, index_by_key, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    split,
    add_duplicate_and_null_ids,
)


def longest_common_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for index, right_word in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_word == right_word
                else max(prev_row[index + 1], row[-1])
            )
    return row[-1]


def assert_sound_and_complete(passages, texts):
    """Assert that no passage overstates its similarity and that every exact 50-word copy lies within a passage.

    Only copies from an earlier document that have more than 10 distinct words must be covered.
    """
    words_by_doc = {doc_id: split(text) for doc_id, text in sorted(texts.items())}
    for row in passages:
        passage_words = words_by_doc[row["doc_id"]][row["start"] : row["end"]]
        source_words = words_by_doc[row["source_doc_id"]][
            row["source_start"] : row["source_end"]
        ]
        assert (
            row["source_doc_id"] < row["doc_id"]
            and len(passage_words) == row["end"] - row["start"] >= 50
        )
        lcs_length = (
            len(passage_words)
            if passage_words == source_words
            else longest_common_length(passage_words, source_words)
        )
        assert (
            0.8
            <= row["similarity"]
            <= lcs_length / max(len(passage_words), len(source_words))
        )
    first_doc_by_window = {}
    for doc_id, words in words_by_doc.items():
        spans = [
            (row["start"], row["end"]) for row in passages if row["doc_id"] == doc_id
        ]
        for start in range(len(words) - 49):
            window = tuple(words[start : start + 50])
            if (
                first_doc_by_window.setdefault(window, doc_id) < doc_id
                and len(set(window)) > 10
            ):
                assert any(
                    span_start <= start <= span_end - 50
                    for span_start, span_end in spans
                ), (doc_id, start)


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    runs = [(x, rng.randrange(200), rng.randrange(15)) for x in range(0, 180, 20)]

    def score_chain(chain):
        gaps = [(b[0] - a[0] - a[2], b[1] - a[1] - a[2]) for a, b in pairwise(chain)]
        return (
            sum(run[2] + 8 for run in chain) - 0.1 * sum(map(sum, gaps))
            if all(min(gap) > 0 for gap in gaps)
            else 0
        )

    chains = find_collinear_chains(runs, reward=8, gap_cost=0.1, max_gap=1000)
    assert sorted(sum(chains, [])) == runs
    assert score_chain(chains[0]) == pytest.approx(
        max(
            score_chain(chain)
            for size in range(10)
            for chain in combinations(runs, size)
        )
    )


@pytest.mark.parametrize("seed", range(20))
def test_word_matches_form_longest_common_subsequence(seed):
    rng = random.Random(seed)
    left, right = (
        rng.choices([b"a", b"b", b"c", b"d"], k=rng.randrange(90)) for _ in range(2)
    )
    matches = list(lcs_word_matches(left, right))
    assert len(matches) == longest_common_length(left, right)
    assert all(left[x] == right[y] for x, y, _ in matches) and all(
        a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches)
    )


def test_maximal_segments_span_small_edits_but_not_long_gaps():
    blocks = [(0, 0, 30), (31, 31, 2), (34, 33, 30), (120, 100, 60)]
    assert list(find_maximal_segments(blocks, 4)) == [
        Passage(0, 64, 0, 63, 62 / 64),
        Passage(120, 180, 100, 160, 1.0),
    ]


def test_finds_and_removes_injected_passages_among_edge_cases(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(passages_module, "_EXCERPTS_PER_BUNDLE", 8)
    rng = random.Random(1)
    first, second, min_length_passage, frequent_passage, long_text = (
        generate_words(rng, count) for count in (200, 80, 50, 60, 20_000)
    )
    edited = replace_random_words(rng, first[10:190], 10)

    def pad_with_filler(*parts):
        return " ".join(
            word
            for part in parts
            for word in [
                f"x{rng.random()}",
                *part,
                f"x{rng.random()}",
                *generate_words(rng, 70),
            ]
        )

    texts = [
        pad_with_filler(first, second),
        pad_with_filler(
            first[:10]
            + edited[:60]
            + ["three", "more", "words"]
            + edited[60:120]
            + edited[122:]
            + first[190:]
        ),
        pad_with_filler(second, first).upper(),
        pad_with_filler(first[:49]),
        pad_with_filler(min_length_passage[:49]),
        pad_with_filler(min_length_passage[1:]),
        pad_with_filler(min_length_passage),
        pad_with_filler(min_length_passage),
        *[" ".join(long_text)] * 2,
        pad_with_filler(*[generate_words(rng, 90)] * 2),
        *(pad_with_filler(frequent_passage) for _ in range(30)),
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = add_duplicate_and_null_ids(make_documents_df(spark, texts))
    passages_df = find_repeated_passages(docs)
    passages = records(passages_df)
    assert_sound_and_complete(passages, dict(enumerate(texts)))
    assert sorted(
        (row["doc_id"], row["source_doc_id"], row["start"], row["end"])
        for row in passages
    ) == [
        (1, 0, 1, 202),
        (2, 0, 1, 81),
        (2, 0, 153, 353),
        (7, 6, 1, 51),
        (9, 8, 0, 20_000),
        *((doc_id, 11, 1, 61) for doc_id in range(12, 41)),
        (len(texts) - 1, len(texts) - 1 - len(EDGE_CASE_TEXTS), 0, 300),
    ]

    cleaned_by_id = index_by_key(remove_passages(docs, passages_df), "doc_id")
    for doc_id, text in enumerate(texts):
        removed_positions = {
            position
            for row in passages
            if row["doc_id"] == doc_id
            for position in range(row["start"], row["end"])
        }
        assert split(cleaned_by_id[doc_id]["text"]) == [
            word
            for position, word in enumerate(split(text))
            if position not in removed_positions
        ]
        if not removed_positions:
            assert_has_values(cleaned_by_id[doc_id], text=text, words="own words")


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_finds_all_exact_copies_in_sample_data(spark, small_data):
    passages = records(queries.copied_passages(spark, small_data))
    assert passages
    assert_sound_and_complete(
        passages,
        {row["doc_id"]: row["text"] for row in read_table(small_data, "documents")},
    )


def find_passage_spans(spark, *texts):
    """Find and validate repeated passages in word lists, returning sorted (doc_id, source_doc_id, start, end) tuples."""
    texts = [" ".join(words) for words in texts]
    passages = records(find_repeated_passages(make_documents_df(spark, texts)))
    assert_sound_and_complete(passages, dict(enumerate(texts)))
    return sorted(
        (row["doc_id"], row["source_doc_id"], row["start"], row["end"])
        for row in passages
    )


def replace_words_at(words, positions):
    # These edits are synthetic test data.
    return [
        f"changed{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_finds_edited_copy_when_fragments_occur_in_earlier_documents(spark):
    original = generate_words(random.Random(2), 80)
    assert find_passage_spans(
        spark, original[:40], original[40:], original, replace_words_at(original, [40])
    ) == [(3, 2, 0, 80)]


def test_finds_edited_copy_composed_of_frequent_lines(spark, monkeypatch):
    monkeypatch.setattr(passages_module, "_TILE_SIDE", 8)
    rng = random.Random(3)
    original = generate_words(rng, 80)
    distractor_docs = [
        [
            *(f"before{n}x{i}" for i in range(200)),
            *half,
            *(f"after{n}x{i}" for i in range(200)),
        ]
        for n, half in enumerate([original[:40], original[40:]] * 12)
    ]
    assert find_passage_spans(
        spark,
        *distractor_docs[:12],
        original,
        *distractor_docs[12:],
        replace_words_at(original, [40]),
    ) == [(25, 12, 0, 80)]


def test_extends_passage_far_beyond_seed_matches(spark):
    original = [f"word{i}" for i in range(1203)]
    edited_copy = replace_words_at(original, {*range(6, 590, 7), *range(615, 1200, 7)})
    assert find_passage_spans(
        spark, generate_words(random.Random(5), 300) + original, edited_copy
    ) == [(1, 0, 0, 1203)]


def test_finds_passage_from_single_shared_seed(spark):
    rng = random.Random(4)
    originals = [generate_words(rng, 57) for _ in range(20)]
    copies = [replace_words_at(words, range(8, 57, 7)) for words in originals]
    assert find_passage_spans(spark, *originals, *copies) == [
        (20 + n, n, 0, 57) for n in range(20)
    ]


def test_finds_copied_run_of_frequent_line_as_single_passage(spark):
    line = generate_words(random.Random(6), 20)
    assert find_passage_spans(spark, line * 2, line * 30, line * 30) == [(2, 1, 0, 600)]


def test_fully_covers_run_longer_than_its_source(spark):
    line = generate_words(random.Random(7), 20)
    spans = find_passage_spans(
        spark, line * 2, line * 5, line * 30, ["again"] * 50, ["again"] * 333
    )
    covered_positions = {
        (doc_id, position)
        for doc_id, _, start, end in spans
        for position in range(start, end)
    }
    assert covered_positions == {(2, position) for position in range(600)} | {
        (4, position) for position in range(333)
    }


def test_compares_frequent_line_occurrences_only_at_possible_passage_ends(
    spark, monkeypatch
):
    monkeypatch.setattr(passages_module, "_TILE_SIDE", 8)
    searched_row_counts = []
    original_partners = passages_module._partners
    monkeypatch.setattr(
        passages_module,
        "_partners",
        lambda tiles, *args: searched_row_counts.append(tiles.count())
        or original_partners(tiles, *args),
    )
    first, second, tail = (
        [f"{prefix}{i}" for i in range(30)] for prefix in ("first", "second", "tail")
    )
    distractor_docs = [
        [
            *(f"before{n}x{i}" for i in range(60)),
            *line,
            *(f"after{n}x{i}" for i in range(60)),
        ]
        for n, line in enumerate([first, second] * 100)
    ]
    # One copy ends with words shared only with its source; the other ends with a second frequent line.
    copies = [
        first + tail,
        replace_words_at(first + tail, range(30, 54, 7)),
        first + second,
        replace_words_at(first + second, [30]),
    ]
    assert find_passage_spans(spark, *distractor_docs, *copies) == [
        (201, 200, 0, 60),
        (203, 202, 0, 60),
    ]
    assert searched_row_counts[0] < len(distractor_docs)


def test_tile_without_candidate_pairs_has_bounded_memory_per_word():
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(1000)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(1000)]
    tile_rows = [
        {
            "doc_id": doc_id,
            "position": 100,
            "start": 0,
            "block": 0,
            "other": 0,
            "is_open": True,
            "text": text,
        }
        for doc_id, text in enumerate(texts)
    ]
    candidate_iter = passages_module._filter_candidates(
        pa.array(texts), tile_rows, passages_module.PassageConfig()
    )
    tracemalloc.start()
    candidates, (_, peak_bytes) = list(candidate_iter), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not candidates and peak_bytes / (200 * len(texts)) < 80


def test_only_frequent_seeds_need_join_to_resolve_first_occurrence(spark, folder):
    rare_words, frequent_words = (
        [f"{prefix}{i}" for i in range(12)] for prefix in ("rare", "frequent")
    )
    words_by_doc = {
        n: [
            *(f"own{n}x{i}" for i in range(20 - n)),
            *(rare_words if n < 3 else frequent_words),
        ]
        for n in range(12)
    }
    docs = make_documents_df(
        spark, [" ".join(words) for words in words_by_doc.values()]
    ).select("doc_id", "text")
    reversed_docs = docs.coalesce(1).sortWithinPartitions("doc_id", ascending=False)
    seeds_df = stage(
        passages_module._find_seeds(reversed_docs, 0, passages_module.PassageConfig()),
        folder,
    )
    assert {
        row["doc_id"] for row in records(seeds_df) if row["source_doc_id"] is None
    } == set(range(4, 11))
    matches_df = passages_module._resolve_seed_matches(seeds_df, folder).select(
        "doc_id", "x", "source_doc_id", "y"
    )
    expected_sources = {1: 0, 2: 0} | dict.fromkeys(range(4, 12), 3)
    assert sorted(map(tuple, matches_df.collect())) == [
        (n, 20 - n + offset, source, 20 - source + offset)
        for n, source in expected_sources.items()
        for offset in range(5)
    ]


@pytest.mark.parametrize("batch_rows", [1, 2, 7, 1000])
def test_batches_small_tiles_without_mixing_or_splitting_them(batch_rows):
    text = " ".join(f"word{i}" for i in range(60))
    base_row = {
        "tile": 0,
        "block": 0,
        "other": 0,
        "position": 20,
        "start": 0,
        "is_open": True,
        "text": text,
    }
    excerpts = pa.Table.from_pylist(
        [base_row | {"seed": n // 3, "doc_id": 299 - n} for n in range(300)]
    )
    chunks = list(passages_module._chunk_by_tile(iter(excerpts.to_batches(batch_rows))))
    doc_pairs = [
        row[:2]
        for chunk in chunks
        for row in passages_module._search_tiles(chunk, passages_module.PassageConfig())
    ]
    assert len(chunks) <= 300 // batch_rows + 2
    assert sorted(doc_pairs) == [(n, n - n % 3) for n in range(300) if n % 3]


def test_extracts_requested_word_ranges_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(passages_module, "CHUNK_BYTES", 2000)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    requests = [
        {"start": start, "end": start + size}
        for start in (0, 1, 2, 299, 400)
        for size in (1, 3, 300)
    ]
    docs = pa.record_batch(
        {
            "doc_id": range(len(texts)),
            "requests": [requests] * len(texts),
            "text": texts,
        }
    )
    batches = list(passages_module._extract_excerpts(iter([docs[:4], docs[4:]])))
    rows = pa.Table.from_batches(batches).to_pylist()
    assert (
        len(rows) == len(texts) * len(requests)
        and max(batch["text"].nbytes for batch in batches) < 5000
    )
    assert all(
        split(row["text"]) == split(texts[row["doc_id"]])[row["start"] : row["end"]]
        for row in rows
    )
