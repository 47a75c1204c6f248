"""SentencePiece encoding via a sharded lookup table of the corpus's distinct chunks, plus decoding.

Documents are packed into compressed blocks. Each block emits lookup requests for its distinct chunks (see
`marked_words`). Requests are partitioned by chunk hash, so each distinct chunk is encoded once, by the task
that owns its shard. Responses are joined back to their blocks and reassembled by position. A frequent word
therefore costs one request per block rather than one shuffled row per occurrence.

The shard that holds a frequent word receives a request from every block. To keep per-task work independent
of corpus size, each table serves a bounded amount of text, and blocks are spread over as many tables as needed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64
from sentencepiece import SentencePieceProcessor

from tillstream.llm.batches import (
    Batches,
    lengths_to_offsets,
    unflatten_texts,
    flatten_texts,
    hash_strings,
    slice_text_batches,
)
from tillstream.llm.corpus import select_texts
from tillstream.llm.marked_words import (
    encode_chunks,
    split_chunks,
    normalise_texts,
    validate_chunkable_model,
)
from tillstream.llm.vocabularies import read_vocabulary
from tillstream.llm.working import partition_count

ID_TYPE = np.dtype("<u4")
# A task's shard of the lookup table is no larger than its share of the text.
_TEXT_BYTES_PER_SHARD = 32 << 20
_COMPRESSION_LEVEL = 7


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = True,
    add_eos: bool = True,
    round_trip: bool = False,
    block_bytes: int = 8 << 20,
    table_bytes: int = 32 << 30,
) -> DataFrame:
    """Encode each row and return `doc_id`, `n_tokens` and `ids` (packed as little-endian uint32).

    The ids match SentencePiece's `encode` without sampling. With `round_trip`, the same task also adds
    a `decoded` column, as `decode_pieces` would. Null or empty text produces only the BOS and EOS ids,
    and long text is not truncated. Rows are encoded independently, including duplicates and rows with a
    null `doc_id`. Empty input returns no rows. Other columns are ignored. Raises ValueError if the model's
    pieces span chunk boundaries or it does not prefix texts with a marker. Each block holds about
    `block_bytes` of text and each lookup table serves about `table_bytes`; neither affects the ids.
    """
    spark = docs.sparkSession
    model_proto = read_vocabulary(model_path)
    processor = SentencePieceProcessor(model_proto=model_proto)
    validate_chunkable_model(processor)
    bos_bytes = np.array([processor.bos_id()] * add_bos, ID_TYPE).tobytes()
    eos_bytes = np.array([processor.eos_id()] * add_eos, ID_TYPE).tobytes()
    narrow = np.min_scalar_type(processor.get_piece_size())
    model = spark.sparkContext.broadcast(model_proto)

    texts = select_texts(docs)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tables = max(math.ceil(text_bytes / table_bytes), 1)
    n_shards = partition_count(spark, text_bytes // n_tables, _TEXT_BYTES_PER_SHARD)
    # Sort the rows so that a retried task produces the same blocks.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_pack_blocks, model, block_bytes),
        "block string, doc_ids array<long>, marked binary",
    )
    blocks = packed.repartition(n_tables * n_shards, "block")
    requests = blocks.mapInArrow(
        partial(_build_requests, n_shards), "block string, owner int, chunks binary"
    )
    partition_id = pmod(xxhash64("block"), lit(n_tables)).cast("int") * n_shards + col(
        "owner"
    )
    responses = requests.repartitionById(n_tables * n_shards, partition_id).mapInArrow(
        partial(_process_requests, model, narrow), "block string, owner int, ids binary"
    )

    def assemble_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ids = pc.binary_join_element_wise(
            bos_bytes,
            _assemble_token_ids(n_shards, narrow, block["marked"][0], block_responses),
            eos_bytes,
            b"",
        )
        columns = {
            "n_tokens": pc.divide(pc.binary_length(ids), ID_TYPE.itemsize).cast(
                pa.int64()
            ),
            "ids": ids,
        }
        if round_trip:
            columns["decoded"] = _decode(
                SentencePieceProcessor(model_proto=model.value), ids
            )
        return pa.table({"doc_id": block["doc_ids"][0].values, **columns})

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        assemble_block,
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * round_trip,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the packed `ids` with SentencePiece into a `decoded` column. Null ids decode to null."""
    model = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    @arrow_udf("string")
    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            partial(_decode, SentencePieceProcessor(model_proto=model.value)),
            id_batches,
        )

    return encoded.withColumn("decoded", decode("ids"))


def _decode(processor: SentencePieceProcessor, packed: pa.Array) -> pa.Array:
    def decode_row(ids: pa.BinaryScalar) -> bytes | None:
        if not ids.is_valid:
            return None
        return (
            processor.decode(np.frombuffer(ids.as_py(), ID_TYPE).tolist()) or ""
        ).encode()

    return pa.array(map(decode_row, packed), pa.string(), size=len(packed))


def _compress(strings: pa.Array) -> bytes:
    """Compress the string count, lengths and data. Lengths are stored by byte plane because most planes are zero."""
    data, offsets = flatten_texts(strings)
    byte_planes = np.diff(offsets).astype("<u4").view(np.uint8).reshape(-1, 4).T
    stream = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compressobj(
        4 + byte_planes.size + data.size
    )
    header = stream.compress(len(strings).to_bytes(4) + byte_planes.tobytes())
    return (
        header
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        + stream.compress(data)
        + stream.flush()
    )


def _decompress(compressed: pa.Scalar) -> pa.Array:
    raw = np.frombuffer(zstandard.decompress(compressed.as_py()), np.uint8)
    byte_planes, data = np.split(raw[4:], [4 * int.from_bytes(raw[:4])])
    return unflatten_texts(
        data, lengths_to_offsets(byte_planes.reshape(4, -1).T.flatten().view("<u4"))
    )


def _pack_blocks(model: Broadcast, block_bytes: int, batches: Batches) -> Batches:
    """Normalise texts and pack them into compressed blocks, keyed by partition id, block index and content hash."""
    processor = SentencePieceProcessor(model_proto=model.value)
    for index, batch in enumerate(slice_text_batches(batches, block_bytes)):
        compressed_texts = _compress(normalise_texts(processor, batch["text"]))
        block_id = f"{TaskContext.get().partitionId()}-{index}-{xxhash.xxh3_64_hexdigest(compressed_texts)}"
        doc_ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"])
        yield pa.record_batch(
            {"block": [block_id], "doc_ids": doc_ids, "marked": [compressed_texts]}
        )


def _assign_shards(chunks: pa.Array, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk order for requests and responses, and the matching shard ids. Sorted chunks compress better."""
    shard_ids = (hash_strings(chunks) % np.uint64(owners)).astype(
        np.min_scalar_type(owners)
    )
    lexical_order = pc.sort_indices(chunks).to_numpy()
    order = lexical_order[np.argsort(shard_ids[lexical_order], kind="stable")]
    return order, shard_ids[order].astype(np.int32)


def _build_requests(owners: int, blocks: Batches) -> Batches:
    """Group each block's distinct chunks by shard and emit one lookup request per group."""
    for batch in blocks:
        for block_id, compressed_texts in zip(batch["block"], batch["marked"]):
            chunks, _, _ = split_chunks(_decompress(compressed_texts))
            order, shard_ids = _assign_shards(chunks, owners)
            target_shards, starts = np.unique(shard_ids, return_index=True)
            payloads = pa.array(
                [
                    _compress(chunks.take(indices))
                    for indices in np.split(order, starts)[1:]
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(target_shards)),
                    "owner": target_shards,
                    "chunks": payloads,
                }
            )


def _process_requests(model: Broadcast, narrow: np.dtype, batches: Batches) -> Batches:
    """Encode each distinct chunk in this shard and emit one response per request, preserving its chunk order."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    requests = pa.concat_batches(non_empty_batches)
    chunk_arrays = [_decompress(payload) for payload in requests["chunks"]]
    dict_encoded = pa.concat_arrays(chunk_arrays).dictionary_encode()
    lookup_table = _encode_packed_chunks(
        SentencePieceProcessor(model_proto=model.value), narrow, dict_encoded.dictionary
    )
    request_codes = np.split(
        dict_encoded.indices.to_numpy(),
        np.cumsum([len(chunks) for chunks in chunk_arrays[:-1]], dtype=np.int64),
    )
    responses = [_compress(lookup_table.take(codes)) for codes in request_codes]
    yield pa.record_batch(
        {"block": requests["block"], "owner": requests["owner"], "ids": responses}
    )


def _encode_packed_chunks(
    processor: SentencePieceProcessor, narrow: np.dtype, chunks: pa.Array
) -> pa.Array:
    """Encode each chunk and pack its token ids using the `narrow` dtype."""
    ids, lengths = [], []
    for chunk_token_ids in encode_chunks(processor, chunks):
        ids += chunk_token_ids
        lengths.append(len(chunk_token_ids))
    return unflatten_texts(
        np.array(ids, narrow).view(np.uint8),
        lengths_to_offsets(lengths) * narrow.itemsize,
    )


def _assemble_token_ids(
    owners: int, narrow: np.dtype, compressed_texts: pa.Scalar, responses: pa.Table
) -> pa.Array:
    """Build the packed token ids for a block's texts by mapping lookup responses back to chunk positions."""
    chunks, codes, text_offsets = split_chunks(_decompress(compressed_texts))
    ids_by_shard = dict(zip(responses["owner"].to_pylist(), responses["ids"]))
    parts = [_decompress(ids_by_shard[shard_id]) for shard_id in sorted(ids_by_shard)]
    lookup_table = pa.chunked_array(parts, pa.large_binary()).combine_chunks()
    order, _ = _assign_shards(chunks, owners)
    data, byte_offsets = flatten_texts(lookup_table.take(np.argsort(order)[codes]))
    ids = data.view(narrow).astype(ID_TYPE)
    return unflatten_texts(
        ids.view(np.uint8),
        byte_offsets[text_offsets] // narrow.itemsize * ID_TYPE.itemsize,
    ).cast(pa.binary())
