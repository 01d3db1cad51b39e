"""Explicit schemas for every input and output; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

#: The 15 columns of one athlete result row, in file order.
ATHLETE_COLUMNS = ["ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC",
                   "Games", "Year", "Season", "City", "Sport", "Event", "Medal"]

ATHLETE_EVENT_SCHEMA = T.StructType([
    T.StructField("ID", S), T.StructField("Name", S), T.StructField("Sex", S),
    T.StructField("Age", T.IntegerType()), T.StructField("Height", T.DoubleType()),
    T.StructField("Weight", T.DoubleType()), T.StructField("Team", S),
    T.StructField("NOC", S), T.StructField("Games", S),
    T.StructField("Year", T.IntegerType()), T.StructField("Season", S),
    T.StructField("City", S), T.StructField("Sport", S), T.StructField("Event", S),
    T.StructField("Medal", S),
])

#: Landed rows also carry their arrival time (a wall-clock time without zone).
LANDED_ATHLETE_EVENT_SCHEMA = T.StructType(
    ATHLETE_EVENT_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

NOC_SCHEMA = T.StructType([
    T.StructField("NOC", S), T.StructField("region", S), T.StructField("notes", S)])

#: Columns of a catalogue export, all text.
RAW_TITLE_COLUMNS = ["show_id", "type", "title", "director", "cast", "country",
                     "date_added", "release_year", "rating", "duration", "listed_in",
                     "description"]

RAW_TITLE_SCHEMA = T.StructType([T.StructField(c, S) for c in RAW_TITLE_COLUMNS])

LIST_FIELDS = ["director", "cast", "country", "listed_in"]

TITLE_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("show_id", T.LongType()), T.StructField("type", S),
    T.StructField("title", S),
    T.StructField("director", T.ArrayType(S)), T.StructField("cast", T.ArrayType(S)),
    T.StructField("country", T.ArrayType(S)), T.StructField("date_added", S),
    T.StructField("release_year", T.IntegerType()), T.StructField("rating", S),
    T.StructField("duration", S), T.StructField("listed_in", T.ArrayType(S)),
    T.StructField("description", S),
])

TITLE_DOCUMENT_COLUMNS = [f.name for f in TITLE_DOCUMENT_SCHEMA.fields]

#: Export rows also carry the time of their export.
RAW_TITLE_EXPORT_SCHEMA = T.StructType(
    RAW_TITLE_SCHEMA.fields + [T.StructField("exported_at", T.TimestampNTZType())])
