"""Giving the limited rooms of each departure to its bookings, first come, first served."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from berth.functions import parse_price

#: Times a room of the catalog can be given per departure.
PLACES = 5
DEPARTURE = ["destination", "sailing_id"]


def allocate_rooms(bookings: DataFrame, rooms: DataFrame, places: int = PLACES) -> DataFrame:
    """The room each booking gets, NULL if all it would take are gone.

    ``bookings`` are (uid, booking_seq, destination, sailing_id, room_id).  In
    order of booking_seq each takes its own room, or else the cheapest free
    one that is not cheaper.  Bookings of one departure that want the same
    room have the same choices, so once there have been as many of them as
    the departure has places, later ones get nothing.  Only those before that
    are put in turn, which bounds a departure's group by the size of the
    catalog, not by the number of bookings.
    """
    listed = rooms.select("room_id", parse_price(F.col("room_price")).alias("price")).filter("price IS NOT NULL")
    choices = {row["room_id"]: row["price"] for row in listed.collect()}
    order = sorted(choices, key=lambda room: (choices[room], room))
    wanted = bookings.withColumnRenamed("room_id", "wanted_room_id").filter(F.col("wanted_room_id").isin(order))
    nth = F.row_number().over(Window.partitionBy(*DEPARTURE, "wanted_room_id").orderBy("booking_seq", "uid"))
    early = wanted.withColumn("_nth", nth).filter(F.col("_nth") <= places * max(1, len(order))).drop("_nth")

    def take_turns(group: pd.DataFrame) -> pd.DataFrame:
        given, got = Counter(), []
        for row in group.sort_values(["booking_seq", "uid"]).itertuples():
            own = row.wanted_room_id
            rest = [room for room in order if room != own and choices[room] >= choices[own]]
            room = next((room for room in [own, *rest] if given[room] < places), None)
            given[room] += 1
            if room is not None:
                got.append((row.uid, room))
        return pd.DataFrame(got, columns=["uid", "room_id"])

    taken = early.groupBy(*DEPARTURE).applyInPandas(take_turns, "uid string, room_id int")
    return wanted.join(taken, "uid", "left").select("uid", *DEPARTURE, "wanted_room_id", "room_id")
