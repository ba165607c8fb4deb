from collections import Counter

from corpus_pipeline import STAGES, run
from jamline.llm.corpus import load_table, stage
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def count_packed_documents(rows):
    return Counter(
        doc_id
        for row in rows
        for doc_id, offset in zip(row.doc_ids, row.offsets)
        if offset == 0
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_item = generate_text(999, 25)
    clean = {i: generate_text(i, 120) for i in range(60)}
    low_quality = {
        100 + i: generate_text(i, 120).upper().replace(" ", "!! ") for i in range(20)
    }
    duplicates = {
        200: clean[1],
        201: replace_random_words(clean[2], 1, 1),
        202: clean[2].replace(" ", "\n"),
    }
    contaminated = {
        300: f"{generate_text(300, 80)} {benchmark_item} {generate_text(301, 40)}"
    }
    texts = clean | low_quality | duplicates | contaminated
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, ["a", "b", None][doc_id % 3])
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in clean))
            for doc_id in clean | low_quality
            if doc_id % 4
        ],
        benchmark=[(1, benchmark_item)],
    )
    docs_df = with_conflicting_columns(load_table(spark, data_dir, "documents"))
    docs_df, counts_by_stage = docs_df.union(docs_df.filter("doc_id = 5")), []
    for _, apply_stage in STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stage(
            apply_stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        counts_by_stage.append(
            Counter(
                row.doc_id for row in docs_df.collect() if row.text == texts[row.doc_id]
            )
        )

    assert set(counts_by_stage[0]) == set(clean | duplicates | contaminated)
    assert counts_by_stage[1:3] == [
        Counter(set(clean | contaminated)),
        Counter(set(clean)),
    ]
    assert Counter(doc_id % 3 for doc_id in counts_by_stage[3].elements()) == {
        0: 10,
        1: 20,
        2: 30,
    }
    assert (
        count_packed_documents(STAGES[-1][1](spark, docs_df, data_dir).collect())
        == counts_by_stage[3]
    )


def test_full_pipeline_handles_edge_case_texts(spark, corpus_dir):
    doc_counts = count_packed_documents(run(spark, corpus_dir).collect())
    assert len(doc_counts) > 100 and max(doc_counts.values()) <= 3
