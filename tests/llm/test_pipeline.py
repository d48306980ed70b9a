import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lendlens.llm.queries import PIECE_MODEL_FILE
from lendlens.llm.tables import DOCUMENTS, get_tokenizer_path
from lendlens.runtime import parallel_map
from lendlens.sources.store import Store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    records,
)


def add_metadata_columns(docs):
    return docs.withColumns(
        {
            "lang": F.lit("xx"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
    )


def write_benchmark(data_dir, text):
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [text, None]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    generator = TextGenerator(26)
    clean_texts = ["\n".join(generator.lines(30)) for _ in range(20)]
    benchmark_words = generator.words(40)
    unique_lines = generator.lines(40)
    dirty_texts = {
        20: "far too short",
        21: "again and again " * 30,
        22: clean_texts[0],
        23: "\n".join([clean_texts[1], *unique_lines]),
        24: generator.edited(clean_texts[2].replace("\n", " "), 1),
        25: " ".join(
            [
                generator.prose(50),
                *benchmark_words[20:],
                generator.prose(50),
                *benchmark_words[:20],
            ]
        ),
        26: None,
        27: generator.edited(clean_texts[4], 3),
        28: "\n".join([clean_texts[5], "a few words more"]),
    }
    docs = add_metadata_columns(
        documents(
            spark, [*enumerate(clean_texts), *dirty_texts.items(), (3, clean_texts[3])]
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(tmp_path, " ".join(benchmark_words))

    encoded = collect_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path), out=str(tmp_path / "out"))
    )
    store = Store(spark, str(tmp_path / "out"))
    remaining_ids = set(range(29))
    removed_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert store.read(name).columns == DOCUMENTS.columns
        removed_by_stage.append(
            remaining_ids - {row["doc_id"] for row in records(store.read(name))}
        )
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [{20, 21, 26}, {22, 27, 28}, {24}, {25}]

    final_docs = collect_by_doc_id(store.read("decontamination"))
    assert [final_docs[doc_id]["text"] for doc_id in range(20)] == clean_texts
    assert (
        final_docs[23]["text"].endswith("\n".join(unique_lines))
        and final_docs[23]["text"].count("\n") < 50
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    assert set(encoded) == remaining_ids
    for doc_id, row in final_docs.items():
        assert row["n_chars"] == len(row["text"])
        assert (
            encoded[doc_id]["ids"] == tokenizer.encode(row["text"])
            and encoded[doc_id]["round_trip"]
        )


def test_every_stage_handles_edge_cases_and_empty_input(spark, tmp_path):
    write_benchmark(tmp_path, TextGenerator(27).prose(30))
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, TextGenerator(28).prose(20_000))] * 2]
    edge_case_docs = add_metadata_columns(documents(spark, rows)).withColumns(
        dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
    )
    cases = [
        (stage, docs)
        for docs in (edge_case_docs, edge_case_docs.limit(0))
        for _, stage in corpus_pipeline.STAGES
    ]
    results = parallel_map(
        lambda case: records(case[0](spark, case[1], str(tmp_path))), cases
    )
    *filtered, encoded = results[:5]
    kept_by_stage = [
        sorted(((row["doc_id"], row["text"]) for row in stage_rows), key=str)
        for stage_rows in filtered
    ]
    assert (
        kept_by_stage == [rows[-2:], rows, rows[:-1], rows] and results[5:] == [[]] * 5
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    ids = sorted(((row["doc_id"], row["ids"]) for row in encoded), key=str)
    assert ids == [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
