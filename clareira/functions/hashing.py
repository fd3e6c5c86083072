"""Kafka-compatible hash partitioning of message keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    lit,
    octet_length,
    sequence,
    shiftright,
    substring,
    when,
)

from clareira.functions.cells import ColumnOrName

# The MurmurHash2 multiplier and the seed used by Kafka producers.
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(2**32 - 1)


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(shiftright(value, bits))


def murmur2(data: ColumnOrName) -> Column:
    """Compute the unsigned 32-bit MurmurHash2 of a column's bytes; return null for null input."""
    length = octet_length(data)

    def mix_block(acc: Column, offset: Column) -> Column:
        hex_digits = concat(
            *[F.hex(substring(data, offset + i, 1)) for i in (4, 3, 2, 1)]
        )
        word = conv(hex_digits, 16, 10).cast("bigint")
        block_hash = _multiply_uint32(acc).bitwiseXOR(
            _multiply_uint32(_xor_shift(_multiply_uint32(word), 24))
        )
        tail_hash = _multiply_uint32(acc.bitwiseXOR(word))
        return (
            when(offset + 4 <= length, block_hash)
            .when(offset < length, tail_hash)
            .otherwise(acc)
        )

    def finalize(acc: Column) -> Column:
        return _xor_shift(_multiply_uint32(_xor_shift(acc, 13)), 15)

    offsets = sequence(lit(0), length, lit(4))
    return aggregate(
        offsets, length.cast("bigint").bitwiseXOR(_SEED), mix_block, finalize
    )


def kafka_partition(key: ColumnOrName, num_partitions: int) -> Column:
    """Return the partition that Kafka producers assign to a key. Null keys map to partition 0."""
    return coalesce(murmur2(key).bitwiseAND(2**31 - 1) % num_partitions, lit(0)).cast(
        "int"
    )
