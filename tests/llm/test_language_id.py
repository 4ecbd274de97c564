"""Language identification: held-out accuracy, profiles against a plain sum, odd rows."""

import numpy as np

from tableprep.llm.language_id import identify, in_known_language, learn, letters, predicted_languages, profiles


def test_profile_is_sum_of_bound_letters():
    slot, places = letters()
    text = "Ab, äx\n\nq"
    plain = np.zeros(places[0].shape[1])
    line = " ab äx q "
    for a, b, c in zip(line, line[1:], line[2:]):
        if b != " ":
            plain += places[0][slot[ord(a)]] * places[1][slot[ord(b)]] * places[2][slot[ord(c)]]
    got = profiles([None, text, "", "123 !", text * 2])
    assert np.array_equal(got[1], plain) and not got[[0, 2, 3]].any() and got[4].any()


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = predicted_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("42 %", "de"), ("日本語のテキスト", None), ("the dog", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = [r["__lang"] for r in identify(docs, learn(docs)).collect()]
    assert got[:4] == ["en", "de", "und", "und"] and got[5] == "en"
    assert sorted(r.text for r in in_known_language(docs).collect()) == sorted([rows[0][0], rows[1][0], rows[5][0]])
    assert learn(docs.limit(0)) == {} and {r["__lang"] for r in identify(docs, {}).collect()} == {"und"}


def test_short_texts_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text", "lang")
    # Made-up short texts, and a long one in a script that no other text has.
    short, foreign = ["Avec.", "A.", "Edrere.", "Zq", "Xylo"], "日本語のテキストです" * 5
    kept = {r.text for r in in_known_language(docs.unionByName(spark.createDataFrame([(t, None) for t in [*short, foreign]], "text string, lang string"))).collect()}
    assert kept >= set(short) and foreign not in kept
    assert in_known_language(docs.selectExpr("text", "cast(null as string) as lang")).count() == docs.count()
