"""Count the tokens of texts from the frequencies of their chunks.

A chunk is a word with the blank before it and the marks behind it.  Each worker encodes a
distinct chunk once and remembers only its number of tokens.  A document's count is the sum
over its distinct chunks of that number times the chunk's frequency, so no ids are kept or put
together.  The frequencies are joined to the numbers inside each task, as the chunks of all
documents take more room than the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.chunk_table import library_table, text_slices

#: Bits for a chunk's slot in a worker's table, beside the number of its text.
SLOT_BITS = 32


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, tokens as the tokenizers library gives them.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer, without added special
    tokens.  Null and empty texts have no tokens; repeated rows each get their count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = library_table(shared.value, keep_ids=False)
        for batch in batches:
            tokens = [np.zeros(0, np.int64)]
            for _, data, bounds in text_slices(batch.column("text")):
                slots, texts = table.chunks(data, bounds)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(texts))
                chunks, frequency = np.unique((text << SLOT_BITS) | slots, return_counts=True)
                sums = np.zeros(len(bounds) - 1, np.int64)
                np.add.at(sums, chunks >> SLOT_BITS, frequency * table.length[chunks & ((1 << SLOT_BITS) - 1)])
                tokens.append(sums)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), np.concatenate(tokens)],
                                  ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
