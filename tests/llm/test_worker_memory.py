"""What a Python worker keeps in memory between tasks."""

import gc
import weakref

import pyarrow as pa
from pyspark import Broadcast

from jsonsieve.llm import bpe, text
from jsonsieve.llm.queries import tokenizer_file


def test_the_merger_goes_with_its_vocabulary(spark):
    shared: Broadcast = spark.sparkContext.broadcast(tokenizer_file("word_bpe_49k.json").decode())
    merger = weakref.ref(bpe._merger(shared))
    assert merger() is bpe._merger(shared)
    del shared
    gc.collect()
    assert merger() is None


def test_free_memory_is_returned_before_every_batch(monkeypatch):
    returned = []
    monkeypatch.setattr(text, "return_memory", lambda: returned.append(1))
    batch = pa.record_batch({"text": ["a", None, "b c"]})
    assert [s.num_rows for s in text.slices(iter([batch, batch]))] == [3, 3]
    assert len(returned) == 2
