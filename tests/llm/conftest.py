import pytest

#: Invented texts that cover what corpora hold: several scripts, contractions, runs of white
#: space, special-token strings, digits, emoji, combining marks, and words of extreme length.
TEXTS = [
    "The quick brown fox can't jump; it'll re-read John's 12 notes.", "the QUICK brown fox can't jump; it'll re-read john's 12 notes.",
    "", None, " ", "\n\n  \t x  \n", "a", "''s 'S '' 's's 'll'llama 'r 're", "   leading and trailing   ",
    "Straße, élève, ÀÉÎ — naïve coöperation…", "ΑΣ ΟΔΟΣ σς", "日本語のテキスト 中文 ١٢٣ ४५ Ⅷ ½", "é ́ ä ‍​ x y z　w\u0085v",
    "👩‍👩‍👧 🇫🇷 ok", "<|endoftext|> ends <|endoftext|><|startoftext|>", "x" * 5000, "ab" * 3000 + " " * 50 + "1" * 700,
    "word " * 4000, "one\r\ntwo\x0bthree\x0cfour\x1cfive\x1fsix", "\x00 null \x01 control", "12345 6 78,9.10", "-- ** ?! '' \"",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Each text once, one of them twice as a repeated row, with columns named like the
    operators' own."""
    rows = [(i, text, ("en", "fr", None)[i % 3], ("b", "a", None)[i % 3], -i, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, row long, digit string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.filter("false")
