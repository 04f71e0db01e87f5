"""Small made-up documents with the cases every operator must answer."""

COLUMNS = "doc_id long, text string, lang string, n_chars long, component string, `count` long, key string, score string"
PASSAGE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog"),
    (2, "The quick  brown fox\njumps over the lazy dog "),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (6, f"Before it. {PASSAGE} and after"),
    (7, f"Another start {PASSAGE} another end"),
    (8, "x" * 50_000),
    (9, "é ñ 漢字 <|endoftext|>   　 end"),
    (1, "The quick brown fox jumps over the lazy dog"),
    (None, "Without an id"),
    (None, None),
]


def documents(spark, texts=TEXTS):
    """Documents with columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", len(t or ""), "own", 7, "own", "own") for i, t in texts], COLUMNS)
