import pytest

from dockhouse.llm import queries
from dockhouse.llm.language import fit_language_model, identify_languages
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df
from tests.llm.made_up import documents, random_text, add_clashing_columns

# Synthetic languages. The second is written in two scripts.
SCRIPTS = [("aa", "aeiktms"), ("bb", "oulrnpz"), ("bb", "жзклмоу")]


def create_labelled_df(spark, examples: list):
    return add_clashing_columns(create_df(spark, "lang string, text string", examples))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, random_text(seed, 5 + seed, letters))
        for lang, letters in SCRIPTS
        for seed in range(150)
    ]
    mislabelled = [
        ("aa", random_text(seed, 80, SCRIPTS[1][1])) for seed in range(200, 208)
    ]
    edge_cases = [(None, "no label"), ("cc", None), ("cc", "123"), *examples[:1] * 300]
    return fit_language_model(
        create_labelled_df(spark, examples + mislabelled + edge_cases)
    )


def test_identifies_language_across_scripts_and_text_lengths(spark, model):
    cases = [
        (lang, random_text(1000 + num_words, num_words, letters))
        for lang, letters in SCRIPTS
        for num_words in (4, 50, 100_000)
    ]
    predictions = identify_languages(
        documents(spark, [text for _, text in cases]), model
    )
    expected = [(doc_id, lang, False) for doc_id, (lang, _) in enumerate(cases)]
    assert_same_rows(predictions.select("doc_id", "lang_pred", "rejected"), expected)


def test_out_of_distribution_texts_are_rejected_but_keep_prediction(spark, model):
    outliers = documents(
        spark, [random_text(0, 200, "αβγδεζηθ"), random_text(0, 200, "bcdfghjqvwxy")]
    )
    for lang, score, rejected in rows(
        identify_languages(outliers, model).select("lang_pred", "score", "rejected")
    ):
        assert lang in ("aa", "bb") and 0 <= score < 0.2 and rejected


def test_edge_case_rows(spark, model):
    text = random_text(999, 30, SCRIPTS[0][1])
    docs = documents(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, None),
            (3, ""),
            (4, "12 + 3 = ²!\x00"),
        ],
    )
    predictions = identify_languages(docs, model)
    expected = [
        (None, "aa", False),
        *[(1, "aa", False)] * 2,
        *((doc_id, "und", True) for doc_id in (2, 3, 4)),
    ]
    assert_same_rows(predictions.select("doc_id", "lang_pred", "rejected"), expected)
    assert predictions.columns == [*docs.columns, "lang_pred", "rejected"]


@pytest.mark.parametrize(
    ("examples", "expected"), [([], "und"), ([("y", "same"), ("x", "same")], "x")]
)
def test_empty_training_set_and_tied_scores(spark, examples, expected):
    small_model = fit_language_model(create_labelled_df(spark, examples))
    assert (
        identify_languages(documents(spark, ["same"]), small_model).first().lang_pred
        == expected
    )
    assert identify_languages(documents(spark, []), small_model).count() == 0


def test_sampling_retains_languages_despite_duplicate_and_null_texts(spark):
    aa_examples = [("aa", random_text(seed, 40, SCRIPTS[0][1])) for seed in range(30)]
    bb_examples = [("bb", random_text(seed, 40, SCRIPTS[1][1])) for seed in range(3)]
    training_df = create_labelled_df(
        spark,
        aa_examples + bb_examples + bb_examples[:1] * 5000 + [("bb", None)] * 5000,
    )
    assert sorted(
        set(fit_language_model(training_df, examples_per_language=10).languages)
    ) == ["aa", "bb"]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = queries.document_languages(spark, data_dir).filter("held_out")
    evaluation_df = predictions.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate = evaluation_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02
