"""Made-up rows with what real tables also hold: NULL ids and texts, empty and very long texts,
repeated rows, and a column whose name operators use themselves."""

ODD_SCHEMA = "doc_id bigint, text string, score string"
ODD_DOCUMENTS = [
    (1, "the quick brown fox", "a"), (1, "the quick brown fox", "a"), (2, "", "b"), (3, None, "c"),
    (None, "a text without an id", "d"), (4, " \t\n ", "e"), (5, "word " * 30_000, "f"), (6, "x" * 50_000, None),
]
