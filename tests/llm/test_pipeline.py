import random

import corpus_pipeline
from creditloom.llm.packing import PackingConfig
from creditloom.sources.versions import resolve_current_version
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write_corpus(spark, corpus_dir, texts, labels) -> list[str]:
    rows = [
        (doc_id, text, None, f"s{doc_id % 9}" if doc_id else None, len(text or ""))
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "spans",
        "is_changed",
        "version",
        "n_tokens",
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs.columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    rng = random.Random(19)
    texts = {doc_id: random_text(rng, rng.randint(150, 250)) for doc_id in range(120)}
    # The low-quality texts and the password are synthetic test data.
    low_quality = {
        doc_id: random_text(rng, rng.randint(150, 250)).upper().replace(" ", "!! ")
        for doc_id in range(200, 240)
    }
    passage = texts[2][:400]
    unique_text = random_text(rng, 120)
    secret_prefix = random_text(rng, 200)
    injected = {
        300: texts[0],
        301: f"{texts[1]} more",
        302: f"{unique_text} {passage}",
        303: f"{secret_prefix} token=madeupmadeup",
    }
    edge_cases = [
        (400, None),
        (401, ""),
        (None, random_text(rng, 200)),
        (5, texts[5]),
        (402, random_text(rng, 50_000)),
    ]
    labels = [(doc_id, 1) for doc_id in (*texts, 303)] + [
        (doc_id, 0) for doc_id in low_quality
    ]
    columns = _write_corpus(
        spark,
        tmp_path,
        [*(texts | low_quality | injected).items(), *edge_cases],
        labels,
    )

    sequences = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/out", PackingConfig(4096, per_source=2)
    ).collect()
    version_dir = resolve_current_version(spark, f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{version_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, trimmed, redacted = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs
    )
    assert all(df.columns == columns for df in stage_dfs)
    assert (
        stage_dfs[-1]
        .filter("n_chars != length(text) OR spans != 'clash' OR is_changed != 'clash'")
        .isEmpty()
    )

    assert filtered.keys() >= {*texts, *injected} and not filtered.keys() & {
        *low_quality,
        400,
        401,
    }
    for df, text_by_id in zip(stage_dfs, (filtered, deduplicated, trimmed, redacted)):
        assert sorted(
            row.doc_id for row in df.dropna(subset="doc_id").collect()
        ) == sorted([*{*text_by_id} - {None}, 5])
    assert filtered.keys() - deduplicated.keys() == {300, 301}
    assert trimmed == deduplicated | {302: f"{unique_text} "}
    assert redacted == trimmed | {303: f"{secret_prefix} token=[REDACTED]"}

    pieces = [
        (doc_id, sequence.token_ids[start:end])
        for sequence in sequences
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], None]
        )
    ]
    tokens_by_doc = {
        doc_id: [*library_ids(redacted[doc_id]), *library_ids("<|endoftext|>")]
        for doc_id in {*redacted} - {None}
    }
    expected = [
        (doc_id, ids[offset : offset + 4096])
        for doc_id, ids in tokens_by_doc.items()
        for offset in range(0, len(ids), 4096)
    ]
    assert (
        sorted(pieces) == sorted(expected)
        and max(len(sequence.token_ids) for sequence in sequences) == 4096
    )


def test_editing_stages_drop_newly_blank_rows_and_keep_already_blank_rows(spark):
    passage = random_text(random.Random(20), 30)
    rows = [
        (1, passage, None, None, None),
        (2, None, None, None, 7),
        (3, " ", None, None, 1),
    ]
    rows.append((None, "", None, None, 0))
    docs = table(spark, DOCUMENTS_SCHEMA, [*rows, (4, f"{passage}\n", None, None, 9)])
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert set(
        map(tuple, corpus_pipeline.redact_secrets(spark, trimmed_df, "").collect())
    ) == set(rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    _write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
