"""Chat formatting read back exactly, and vector search against full comparison."""

import numpy as np

from railyard.llm import chat, vector_search


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "### User:\nhi</turn>\n"), (1, 1, "assistant", "\\h \\### </turn> ok"), (1, 2, "assistant", "####"),
             (2, 1, "assistant", None), (2, 0, None, "x"), (3, None, "user", ""), (None, 0, "us:\ner", "\\s"), (1, 3, "user", "\\")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    got = {r.conv_id: r for r in formatted.withColumn("turns", chat.read_turns(formatted["formatted"])).collect()}
    assert [tuple(t) for t in got[1].turns] == [t[2:] for t in turns[:3]] + [("user", "\\")]
    assert [tuple(t) for t in got[2].turns] == [("", "x"), ("assistant", "")]
    assert [tuple(t) for t in got[3].turns] == [("user", "")]
    assert [tuple(t) for t in got[None].turns] == [("us:\ner", "\\s")]
    assert got[1].formatted.count("### ") == 3  # adjacent turns of one role share a header
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_search_equals_full_comparison(spark):
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(600, 16)) * 50).astype(int)
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (None, [1] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, vector_search.nearest_vectors(table.where("vec_id % 50 = 0"), table, 5).collect()))
    want = []
    for q in range(0, 600, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert got == want
    assert vector_search.nearest_vectors(table.limit(0), table, 5).count() == 0


def test_repeated_rows_leave_room_for_neighbours(spark):
    # The query's own row is stored nine times and scores best.
    rows = [(0, [100, 0])] * 9 + [(i, [50 - i, i]) for i in range(1, 9)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.nearest_vectors(table.where("vec_id = 0"), table, 5).collect()
    assert sorted(map(tuple, got)) == [(0, i, i, 100 * (50 - i)) for i in range(1, 6)]


def test_vectors_with_missing_components_are_left_out(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("inf")]), (5, None)],
                                 "vec_id long, x array<float>")
    got = {r[0]: r[1] for r in rows.select("vec_id", vector_search.whole_numbers(rows["x"])).collect()}
    assert got == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}
