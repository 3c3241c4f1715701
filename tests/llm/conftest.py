import random

import pytest

from creditlens.llm import exchange, repeated_bytes

SCHEMA = "doc_id long, text string, source string, n_words string, shard string, part string, block int"


@pytest.fixture(scope="session")
def made_up_documents(spark):
    """Invented texts with copies, near copies, shared passages and odd rows; some columns clash with results."""
    rng = random.Random(5)
    words = ["w%d" % i if i % 7 else "Été%d," % i for i in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    texts = []
    for i in range(120):
        own = rng.choices(words, k=rng.choice([3, 20, 60, 150]))
        if i % 5 == 1:
            own = texts[-1].replace("\n", " ").split()
            if own and i % 10 == 1:
                own[rng.randrange(len(own))] = "edited"
        text = " ".join(own)
        if i % 6 == 2:
            text += "\n" + passage + "\n" + text[:30] + "\n" + passage
        texts.append(text)
    texts += ["", " \n\t ", "one", "two words", "a b c d", "a b c d", "x" * 250, "<|endoftext|> end  of  text ",
              " ".join(["same words here again"] * 500), "line\n" * 300, "THE\tUPPER case\r\nÉ"]
    rows = [(7 * i, t, ["b", "a", "é", None][min(i % 9, 3)], "x", "y", "z", 1) for i, t in enumerate(texts)]
    rows.append((9999, None, "b", None, None, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(made_up_documents):
    return {r.doc_id: r.text or "" for r in made_up_documents.collect()}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    """Run a test also with texts in many small blocks, many buckets and relays between them."""
    if request.param == "many blocks":
        monkeypatch.setattr(exchange, "BLOCK_BYTES", 4000)
        monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 4000)
        monkeypatch.setattr(exchange, "BUCKET_BYTES", 6000)
        monkeypatch.setattr(exchange, "FAN", 4)
