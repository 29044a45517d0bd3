"""The corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def made_up_documents():
    """Random words, so that no two texts are near each other."""
    rnd = random.Random(3)
    syllables = {"en": ["the", "ing", "th", "ough", "wh"], "de": ["sch", "ein", "ung", "pf", "ich"]}

    def text(lang):
        return " ".join("".join(rnd.choices(syllables[lang], k=rnd.randrange(1, 4))) for _ in range(60))

    return [(i, text(lang), lang, "web") for i, lang in enumerate(["en", "de"] * 20)]


def kept(spark, stage, rows):
    return sorted((tuple(r) for r in stage(spark, spark.createDataFrame(rows, COLUMNS), "").collect()), key=str)


def test_rows_that_share_or_lack_an_id_are_judged_alone(spark):
    clean = made_up_documents()
    clean = [(None if i > 35 else i // 2, *rest) for i, *rest in clean]
    rejected = [(0, "12 ?!", None, "web"), (None, None, None, None)]
    assert kept(spark, corpus_pipeline.recognise_language, clean + rejected) == sorted(clean, key=str)
    copies = [clean[0], clean[-1], clean[-1]]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert kept(spark, stage, clean + copies) == sorted(clean, key=str)


def test_documents_without_any_label_are_kept(spark):
    clean = [(i, text, None, source) for i, text, _, source in made_up_documents()]
    assert kept(spark, corpus_pipeline.recognise_language, clean + [(99, "12 ?!", None, "web")]) == sorted(clean, key=str)


def test_all_stages_in_turn(spark, tmp_dir):
    rows = made_up_documents()
    spark.createDataFrame(rows + rows[:5] + [(98, "12 ?!", None, "web")], COLUMNS).write.parquet(f"{tmp_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {r["doc_id"] for r in result} == {i for i, *_ in rows} and all(4 * r["n_tokens"] == len(r["token_ids"]) for r in result)
