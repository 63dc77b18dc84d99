import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def documents(spark):
    """Makes a documents table of the given texts, with columns whose names operators use themselves."""
    def make(texts, sources=None, first_id=0):
        rows = [(first_id + i, text, None, (sources or ["host"] * len(texts))[i], None if text is None else len(text))
                for i, text in enumerate(texts)]
        frame = spark.createDataFrame(rows, DOCUMENT)
        for name in ("start", "host", "hub", "key", "secrets", "linked", "component", "id", "spans"):
            frame = frame.selectExpr("*", f"'kept' as `{name}`")
        return frame
    return make
