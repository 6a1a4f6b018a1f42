"""Customers behind devices and user ids: everything that a chain of logins connects.

A device and a user id are linked where a row holds both.  Each user id first links its devices to
the smallest of them, which leaves a graph of devices alone with one link for each login pair.
Connected groups then come from repeated joins: no group, however large, has to fit in one task, and
adaptive execution splits the rows of an id that very many others share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.sources.checkpoints import checkpointed


def real_device(column: str = "device_id") -> Column:
    """True for ids that name a device: not null, not the header text, and more than zeros, dashes and spaces."""
    return F.coalesce((F.col(column) != "device_id") & F.col(column).rlike("[^0 -]"), F.lit(False))


def connected_groups(links: DataFrame, within: list[str]) -> DataFrame:
    """Each linked ``node`` with the smallest node that links lead to (``hub``), itself left out.

    ``links`` has the columns ``within``, which links never cross, then ``node`` and ``hub``.  Two steps
    alternate until nothing changes: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours.  The number of rounds grows with the logarithm of the longest chain.
    """

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*within, "node").agg(F.min("hub").alias("low"))

    now = checkpointed(links.where("node != hub").select(*within, F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*now.columns).cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now
        before = state
        both = now.unionByName(now.select(*within, F.col("hub").alias("node"), F.col("node").alias("hub")))
        low = lowest(both).select(*within, "node", F.least("node", "low").alias("low"))
        large = both.join(low, [*within, "node"]).where("hub > node").select(*within, F.col("hub").alias("node"), F.col("low").alias("hub")).distinct()
        small = large.join(lowest(large), [*within, "node"])
        handed = small.select(*within, F.explode(F.array("node", "hub")).alias("node"), F.col("low").alias("hub"))
        now = checkpointed(handed.where("node != hub").distinct())


def customer_identities(events: DataFrame) -> DataFrame:
    """The customer of every device and user id, per brand.

    Input: ``brand``, ``device_id`` and ``user_id``.  Rows without a real device are ignored; a user id
    that is null or ``''`` links nothing.  Returns brand, kind (``device`` or ``user``), id and
    customer_id, the smallest device id of the customer.  Ids compare exactly.
    """
    rows = checkpointed(events.where(real_device()).select("brand", "device_id", F.nullif("user_id", F.lit("")).alias("user_id")).distinct())
    logins = rows.where("user_id is not null")
    users = logins.groupBy("brand", "user_id").agg(F.min("device_id").alias("node"))
    links = logins.join(users, ["brand", "user_id"]).select("brand", F.col("device_id").alias("node"), F.col("node").alias("hub"))
    groups = connected_groups(links, ["brand"])
    devices = rows.select("brand", F.lit("device").alias("kind"), F.col("device_id").alias("id"), F.col("device_id").alias("node")).distinct()
    both = devices.unionByName(users.select("brand", F.lit("user").alias("kind"), F.col("user_id").alias("id"), "node"))
    return both.join(groups, ["brand", "node"], "left").select("brand", "kind", "id", F.coalesce("hub", "node").alias("customer_id"))
