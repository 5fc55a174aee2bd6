import random
from collections import Counter

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows
from tickvol.frames import create_local_df
from tickvol.llm.queries import load
from tickvol.llm.staging import materialize

METADATA_SCHEMA_SUFFIX = ", lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, texts: list[tuple], toxic_ids: range) -> str:
    rows = [
        (n, text, None, "rare" if (n or 0) % 9 == 1 else "big", None)
        for n, text in texts
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows, METADATA_SCHEMA_SUFFIX)
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n in toxic_ids)) for n, _ in texts[:100]]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    rng = random.Random(10)
    toxic_ids = range(0, 120, 4)
    # "grawlix" is a made-up insult.
    texts = {
        n: random_text(rng, 150) + " grawlix" * (n in toxic_ids) for n in range(120)
    }
    texts |= {200: texts[1], 201: f"{texts[2]} more", 202: f"1{texts[3][:300]}2"}
    texts |= {203: texts[4].removesuffix(" grawlix"), None: "no id"}
    texts |= {n: text and text[:20] for n, text in enumerate(EDGE_CASE_TEXTS, 300)}
    corpus_dir = write_corpus(
        spark, tmp_path, [*texts.items(), (5, texts[5])], toxic_ids
    )

    stage_dfs = [load(spark, corpus_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    corpus.assert_conflicting_columns_preserved(stage_dfs[-2])
    _, non_toxic, deduplicated, trimmed, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    expected = {n: text for n, text in texts.items() if n not in toxic_ids}
    assert sorted_rows(row[:2] for row in non_toxic) == sorted_rows(
        [*expected.items(), (5, texts[5])]
    )
    del expected[200], expected[201]
    assert sorted_rows(row[:2] for row in deduplicated) == sorted_rows(expected.items())
    assert sorted_rows(row[:2] for row in trimmed) == sorted_rows(
        (expected | {202: "12"}).items()
    )
    assert all(row.n_chars == len(row.text) for row in trimmed if row.text)

    words_by_source = Counter(
        row.source for row in mixed for _ in corpus.split_words(row.text)
    )
    assert words_by_source["rare"] == 3 * sum(
        len(corpus.split_words(r.text)) for r in trimmed if r.source == "rare"
    )
    assert (
        abs(
            words_by_source.total()
            - sum(len(corpus.split_words(row.text)) for row in trimmed)
        )
        <= 75
    )
    expected_encoded = (
        (row.doc_id, tokenizer.encode_ordinary(row.text or ""), True) for row in mixed
    )
    assert sorted_rows(
        (row.doc_id, row.ids, row.round_trip) for row in encoded
    ) == sorted_rows(expected_encoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], range(0))
    ).isEmpty()
