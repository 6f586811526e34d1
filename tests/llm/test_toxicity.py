"""Toxicity scores don't depend on neighbouring rows. All texts are made up."""

import numpy as np

from arbor.llm.bytewise import Vocabulary, hash_words
from arbor.llm.toxicity import ToxicityModel


def test_texts_are_scored_alone():
    texts = [b"well now!", b"!", b"! no", b"", b"what??", b"? you", b"###", b"#"]
    model = ToxicityModel(Vocabulary(hash_words(["you"])), np.array([1.0, 0.5, 0.7, 0.9, 1.1, -1.0]))

    def scores(texts):
        return model.score(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])).tolist()

    assert scores(texts) == [scores([t])[0] for t in texts]
    assert scores(texts[::-1]) == scores(texts)[::-1]
