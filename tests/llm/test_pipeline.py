"""End-to-end and per-stage pipeline tests. All low-quality text and credentials are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import to_multiset, make_df, listed

BENCHMARK_TEXT = generate_text(random.Random(8), 30)


def write_corpus(spark, corpus_dir, rows, labels, benchmark_rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    clean_docs = {doc_id: generate_text(rng, 200) for doc_id in range(150)}
    noisy_docs = {
        doc_id: generate_text(rng, 80).replace(" ", "$$$ ")
        for doc_id in range(150, 200)
    }
    benchmark_text = generate_text(rng, 30)
    secret_context = generate_text(rng, 200)
    injected_docs = {
        200: clean_docs[0],
        201: f"{clean_docs[1]} and a little more",
        202: f"{generate_text(rng, 200)} {benchmark_text}",
        203: f"{secret_context} password = madeup12345",
    }
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(0, 200, 2)]
    rows = [*(clean_docs | noisy_docs | injected_docs).items(), *EDGE_CASE_ROWS]
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    )

    result = result.toArrow().to_pandas()
    first_epoch = result[result.epoch == 0]
    actual_docs = first_epoch[first_epoch.doc_id.between(0, 999)]
    expected_docs = clean_docs | {203: f"{secret_context} password = [REDACTED]"}
    assert sorted(zip(actual_docs.doc_id, actual_docs.text)) == sorted(
        expected_docs.items()
    )
    assert list(result.n_chars) == [len(text) for text in result.text]
    assert result.taken.sum() == pytest.approx(1.5 * first_epoch.taken.sum(), abs=0.5)
    assert result.position.is_monotonic_increasing
    assert set(result.score) == set(result.key) == {"mine"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        listed(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])))
        == []
    )


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    """Write a corpus whose labels reject noisy and blank text, with ``BENCHMARK_TEXT`` in its benchmark."""
    rng = random.Random(9)
    clean_texts = [generate_text(rng, 60) for _ in range(60)]
    low_quality_texts = [
        *(generate_text(rng, 60).replace(" ", "$$$ ") for _ in range(30)),
        *[""] * 10,
    ]
    labels = [
        (doc_id, int(doc_id < len(clean_texts)))
        for doc_id in range(len(clean_texts + low_quality_texts))
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_rows = [(1, BENCHMARK_TEXT), (2, None), (3, "")]
    return write_corpus(
        spark,
        corpus_dir,
        list(enumerate(clean_texts + low_quality_texts)),
        labels,
        benchmark_rows,
    )


def test_filter_quality_classifies_each_row_by_text(spark, side_tables):
    rng = random.Random(10)
    clean_rows = [
        *[(1, generate_text(rng, 60))] * 2,
        (None, generate_text(rng, 60)),
        EDGE_CASE_ROWS[5],
    ]
    low_quality_rows = [
        *[(1, generate_text(rng, 60).replace(" ", "$$$ "))] * 2,
        (2, None),
        (3, ""),
        (None, " \n"),
    ]
    filtered_df = corpus_pipeline.filter_quality(
        spark, documents(spark, clean_rows + low_quality_rows), side_tables
    )
    assert to_multiset(filtered_df) == to_multiset(documents(spark, clean_rows))


def test_deduplicate_keeps_first_document_per_cluster(spark, side_tables):
    text = generate_text(random.Random(11), 100)
    retained_rows = [(1, f"{text} and more"), (4, text[: len(text) // 2]), (None, text)]
    rows = [(2, text), (3, text.upper()), *retained_rows, *EDGE_CASE_ROWS]
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, documents(spark, rows), side_tables
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        documents(spark, [*retained_rows, *set(EDGE_CASE_ROWS)])
    )


def test_decontaminate_drops_ten_word_overlap_but_not_nine(spark, side_tables):
    nine_gram, ten_gram = (
        " ".join(BENCHMARK_TEXT.split()[5 : 5 + count]) for count in (9, 10)
    )
    clean_rows = [(1, f"before {nine_gram} after"), *EDGE_CASE_ROWS]
    contaminated_rows = [
        (1, ten_gram),
        (1, ten_gram),
        (None, ten_gram.upper()),
        (2, f"{EDGE_CASE_ROWS[5][1]}, {ten_gram}!"),
    ]
    result_df = corpus_pipeline.decontaminate(
        spark, documents(spark, clean_rows + contaminated_rows), side_tables
    )
    assert to_multiset(result_df) == to_multiset(documents(spark, clean_rows))


def test_mask_secrets_redacts_only_credentials(spark, side_tables):
    def make_rows(secret):
        setting = f"password = {secret}"
        return [
            (1, setting),
            (1, setting),
            (None, f"{EDGE_CASE_ROWS[5][1]} {setting}"),
            *EDGE_CASE_ROWS,
        ]

    masked_df = corpus_pipeline.mask_secrets(
        spark, documents(spark, make_rows("madeup12345")), side_tables
    )
    assert to_multiset(masked_df) == to_multiset(
        documents(spark, make_rows("[REDACTED]"))
    )


def test_mix_sources_yields_one_and_a_half_epochs_by_word_count(spark, side_tables):
    mixed_df = corpus_pipeline.mix_sources(
        spark, documents(spark, EDGE_CASE_ROWS), side_tables
    )
    mixed_rows = listed(mixed_df.select("epoch", "doc_id", "text", "taken"))
    expected_first_epoch = [
        (0, doc_id, text, len(words_of(text)))
        for doc_id, text in EDGE_CASE_ROWS
        if words_of(text)
    ]
    assert to_multiset(row for row in mixed_rows if row[0] == 0) == to_multiset(
        expected_first_epoch
    )
    corpus_words, sampled_words = (
        sum(row[-1] for row in rows) for rows in (expected_first_epoch, mixed_rows)
    )
    assert sampled_words == pytest.approx(1.5 * corpus_words, abs=0.5)
