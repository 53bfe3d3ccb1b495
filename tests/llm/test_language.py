"""Tests for language identification: forward algorithm correctness and held-out accuracy."""

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language
from tallyhouse.llm.lattice import vocabulary_for
from tallyhouse.llm.words import get_tokenizer_path
from tallyhouse.operators.frames import create_small_df
from tests.llm import corpus

VOCABULARY = get_tokenizer_path("piece_bpe_32k.model")
LABELLED_SCHEMA = "text string, lang string"

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "th er an in re on at en ou st",
    "bb": "ch er an ei un ge ß en au st",
    "cc": "é er an ai que on ou en le ç",
}


def generate_samples(
    seed: int, docs_per_language: int, num_words: int
) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (corpus.generate_text(rng, num_words, SYLLABLES[lang]), lang)
        for lang in [*SYLLABLES] * docs_per_language
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        *generate_samples(11, 60, 60),
        (None, "aa"),
        ("", "bb"),
        ("no label", None),
        (None, "dd"),
    ]
    labelled_df = corpus.with_colliding_columns(
        create_small_df(spark, rows, LABELLED_SCHEMA)
    )
    return language.train_language_model(labelled_df, VOCABULARY, docs_per_language=40)


def test_lattice_sums_over_every_segmentation():
    vocabulary = vocabulary_for(VOCABULARY)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    log_probs = np.random.default_rng(0).normal(-3, 1, (len(piece_ids), 2))

    def iter_segmentations(text: bytes) -> Iterator[list[int]]:
        if not text:
            yield []
        for end in range(1, len(text) + 1):
            if text[:end] in piece_ids:
                yield from (
                    [piece_ids[text[:end]], *suffix]
                    for suffix in iter_segmentations(text[end:])
                )

    words = [" there", "a", " größe", "  漢🙂", " station"]
    weights = np.array([1, 2, 3, 4, 5])
    log_likelihoods = []
    expected_counts = np.zeros(len(piece_ids))
    for word, weight in zip(words, weights):
        segmentations = list(iter_segmentations(word.encode()))
        probs = np.exp(
            [log_probs[segmentation].sum(axis=0) for segmentation in segmentations]
        )
        log_likelihoods.append(np.log(probs.sum(axis=0)))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum()
        ):
            np.add.at(expected_counts, segmentation, weight * posterior)
    lattice = vocabulary.lattice(pa.array(words))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(
        np.array(log_likelihoods)
    )
    assert np.allclose(lattice.expected_uses(log_probs[:, 0], weights), expected_counts)


def test_identifies_language_of_held_out_texts(spark, model):
    held_out_df = create_small_df(spark, generate_samples(12, 100, 8), LABELLED_SCHEMA)
    predictions = language.identify_languages(held_out_df, model).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 297
    assert all(1 / 3 <= row.score <= 1 for row in predictions)
    assert np.exp(model.log_probs).sum(axis=0) == pytest.approx([1, 1, 1])


def test_edge_case_texts(spark, model):
    rng = Random(13)
    mixed_text = corpus.generate_text(rng, 30_000) + corpus.generate_text(
        rng, 90_000, SYLLABLES["cc"]
    )
    rows = corpus.with_edge_case_rows([mixed_text, "12 + 3 = 15", "a" * 20_000])
    result_df = language.identify_languages(corpus.documents(spark, rows), model)
    predictions = result_df.collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letters
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert {row.lang_pred for row in predictions if row.doc_id == 0} == {"cc"}
    corpus.assert_colliding_columns_preserved(result_df)


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = create_small_df(
        spark,
        [*generate_samples(14, 2, 30), ("1234", None), (None, None)],
        LABELLED_SCHEMA,
    )
    assert corpus.row_multiset(
        language.filter_by_language(docs_df, model, ["bb"]), "lang"
    ) == {("bb",): 2}
    assert language.filter_by_language(docs_df, model).count() == 6


def test_model_trained_without_labels_predicts_undetermined(spark, model):
    empty_df = create_small_df(spark, [], LABELLED_SCHEMA)
    empty_model = language.train_language_model(empty_df, VOCABULARY)
    result_df = language.identify_languages(
        create_small_df(spark, [("text", "aa")], LABELLED_SCHEMA), empty_model
    )
    assert result_df.collect() == [("text", "aa", "und", 0)]
    assert language.identify_languages(empty_df, model).collect() == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        labelled_df = create_small_df(
            spark, generate_samples(15, 1, 5), LABELLED_SCHEMA
        )
        language.train_language_model(labelled_df, VOCABULARY, max_languages=2)
