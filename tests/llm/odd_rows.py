"""Documents made up for the tests: empty, repeated, very long and strange ones."""

TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "a b c", "A B C", "a  b\tc\x0bd\x0ce\rf\n", "é È ß İ  x y\u0085z",
    "the cat sat on the mat the cat sat on the hat\nthe cat\n\nthe cat\n \n", "w " * 3000, "word" * 5000,
    "mixed 中文字 👩‍👩‍👧 text's we're  I'll\r\n\r\n  end  ", "x\u001cy \u001f z", "same text", "same text",
    " ".join(f"w{i * i % 977}" for i in range(4000)),
]
SCHEMA = "doc_id long, text string, source string, t string, a int"


def rows(texts=TEXTS):
    """Rows with null and repeated sources, and columns named like the operators' own."""
    return [(i, t, (None, "src0", "src0", "src1")[i % 4], "clash", i) for i, t in enumerate(texts)]
