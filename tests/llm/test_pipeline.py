"""The corpus pipeline: what it packs can be decoded back to the texts that its filters kept."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from flowlens.llm import packing
from flowlens.llm.common import tokenizer_file
from flowlens.sources.tables import read_table


def test_sequences_hold_the_kept_texts(spark, small_dir):
    library = Tokenizer.from_file(tokenizer_file(None, packing.TOKENIZER))
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, small_dir, "documents").collect()}
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in corpus_pipeline.run(spark, small_dir).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], ids))
        documents[r["doc_id"]].append((r["piece"], ids))
    for parts in sequences.values():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= packing.CAPACITY
    for doc_id, parts in documents.items():
        joined = [i for _, ids in sorted(parts) for i in ids]
        assert joined == library.encode(texts[doc_id], add_special_tokens=False).ids + [0]
    kept = [texts[d].lower() for d in documents]
    assert len(set(kept)) == len(kept) > len(texts) / 2
