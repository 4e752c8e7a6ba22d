"""Price drops inside one sorted range partition: the per-partition helper of the price-drop
report, run by ``mapInPandas`` over Arrow batches."""

from pyspark.sql import types as T

PRICE_STEP = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("previous_seen", T.TimestampNTZType()),
        T.StructField("previous_price", T.IntegerType()),
        T.StructField("seen", T.TimestampNTZType()),
        T.StructField("price", T.IntegerType()),
    ]
)


def partition_price_steps(batches):
    """``mapInPandas`` body over one sorted range partition: price drops between neighbouring
    rows of one address, then the partition's first and last row as ``edge`` rows."""
    import pandas as pd

    carry = None
    first = last = None
    for batch in batches:
        if batch.empty:
            continue
        part = int(batch["part"].iloc[0])
        previous = batch[["address", "seen", "price"]].shift(1)
        if carry is not None:
            previous.iloc[0] = carry
        fell = (previous["address"] == batch["address"]) & (batch["price"] < previous["price"])
        if fell.any():
            yield pd.DataFrame(
                {
                    "kind": "drop",
                    "part": part,
                    "address": batch["address"][fell],
                    "previous_seen": previous["seen"][fell],
                    "previous_price": previous["price"][fell].astype("int32"),
                    "seen": batch["seen"][fell],
                    "price": batch["price"][fell].astype("int32"),
                }
            )
        if first is None:
            first = (part, *batch[["address", "seen", "price"]].iloc[0])
        carry = batch[["address", "seen", "price"]].iloc[-1].tolist()
        last = (part, *carry)
    if first is not None:
        yield pd.DataFrame(
            {
                "kind": ["first", "last"],
                "part": [first[0], last[0]],
                "address": [first[1], last[1]],
                "previous_seen": pd.Series([pd.NaT, pd.NaT], dtype="datetime64[ns]"),
                "previous_price": pd.Series([None, None], dtype="Int32"),
                "seen": pd.Series([first[2], last[2]], dtype="datetime64[ns]"),
                "price": pd.Series([first[3], last[3]], dtype="Int32"),
            }
        )
