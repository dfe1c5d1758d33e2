import pytest

import corpus_pipeline
from classmill.sources.storage import materialize
from tests.llm.corpus import LANGUAGE_SYLLABLES, TextGenerator

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "ambiguous",
    "n_lines",
    "doc_key",
    "contaminated",
    "size",
    "position",
]


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    """Write 40 clean documents plus cases targeting each stage, and return the directory."""
    generators = {
        lang: TextGenerator(4, syllables)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
    }
    languages = [*LANGUAGE_SYLLABLES] * 10
    generator = generators["ka"]
    texts = {
        i: "\n".join(generators[lang].text(30) for _ in range(4))
        for i, lang in enumerate(languages)
    }
    benchmark_text = generator.text(15)
    texts |= {
        100: None,
        101: "",
        102: "1 2 3",
        103: "漢字",
        200: texts[0],
        201: f"{texts[4]}\nkalo mine sura",
        300: generator.edited(texts[8], 1),
        400: f"{generator.text(40)} {benchmark_text}",
        500: generator.text(50_000),
        None: generator.text(20),
    }
    rows = [
        (
            i,
            text,
            dict(enumerate(languages)).get(i),
            i and f"source {i % 3}" or None,
            len(text or ""),
        )
        for i, text in texts.items()
    ]
    path = tmp_path_factory.mktemp("corpus")
    frame(DOCUMENT_SCHEMA, *rows, rows[1]).coalesce(2).write.parquet(
        f"{path}/documents.parquet"
    )
    frame("item_id long, text string", (1, benchmark_text)).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder), name)
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append(sorted(row.doc_id for row in dropped_df.collect()))
        docs = output_df
        assert docs.dtypes == input_dtypes
    assert dropped_ids == [[100, 101, 102, 103], [200], [1, 300], [400]]
    assert docs.where("doc_id = 201").select("text", "n_chars").first() == (
        "kalo mine sura",
        14,
    )

    mixed = corpus_pipeline.mix_sources(spark, docs, folder).toPandas()
    assert mixed.position.is_monotonic_increasing and set(mixed["size"]) == {"mine"}
    assert mixed.doc_id.value_counts().max() == mixed.epoch.max() + 1 == 3


def test_empty_corpus_produces_empty_output(spark, frame, tmp_path):
    frame(DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame("item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["epoch", "position"] and result_df.collect() == []
