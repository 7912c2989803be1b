"""The article record layout: 43 fields in target order, in raw, typed and flat forms."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 43 record fields, in the order of the target table.
RECORD_FIELDS = [
    "uid", "pubdate", "epubdate", "source", "authors", "lastauthor", "title", "sorttitle",
    "volume", "issue", "pages", "lang", "nlmuniqueid", "issn", "essn", "pubtype",
    "recordstatus", "pubstatus", "articleids", "history", "references", "attributes",
    "pmcrefcount", "fulljournalname", "elocationid", "doctype", "srccontriblist", "booktitle",
    "medium", "edition", "publisherlocation", "publishername", "srcdate", "reportnumber",
    "availablefromurl", "locationlabel", "doccontriblist", "docdate", "bookname", "chapter",
    "sortpubdate", "sortfirstauthor", "vernaculartitle",
]

AUTHOR = StructType([
    StructField("name", StringType()),
    StructField("authtype", StringType()),
    StructField("clusterid", StringType()),
])
ARTICLE_ID = StructType([
    StructField("idtype", StringType()),
    StructField("idtypen", IntegerType()),
    StructField("value", StringType()),
])
HISTORY_EVENT = StructType([
    StructField("pubstatus", StringType()),
    StructField("date", StringType()),
])

# The nine list fields and their element types.
ARRAY_TYPES = {
    "authors": ArrayType(AUTHOR),
    "lang": ArrayType(StringType()),
    "pubtype": ArrayType(StringType()),
    "articleids": ArrayType(ARTICLE_ID),
    "history": ArrayType(HISTORY_EVENT),
    "references": ArrayType(StringType()),
    "attributes": ArrayType(StringType()),
    "srccontriblist": ArrayType(StringType()),
    "doccontriblist": ArrayType(StringType()),
}
ARRAY_FIELDS = [f for f in RECORD_FIELDS if f in ARRAY_TYPES]

# Publication dates every stored record must carry, and the two optional dates.
REQUIRED_DATES = ["pubdate", "epubdate", "sortpubdate"]
OPTIONAL_DATES = ["srcdate", "docdate"]
DATE_FIELDS = REQUIRED_DATES[:2] + OPTIONAL_DATES + REQUIRED_DATES[2:]

KEY = "uid"
TEXT_FIELDS = [f for f in RECORD_FIELDS if f not in ARRAY_TYPES and f != KEY
               and f not in REQUIRED_DATES + OPTIONAL_DATES]


def _raw_type(name):
    return ARRAY_TYPES.get(name, StringType())


def _typed_type(name):
    if name == KEY:
        return LongType()
    if name in REQUIRED_DATES or name in OPTIONAL_DATES:
        return TimestampNTZType()
    return ARRAY_TYPES.get(name, StringType())


# A record as delivered: text everywhere except the nine lists.
RAW_RECORD = StructType([StructField(f, _raw_type(f)) for f in RECORD_FIELDS])
# A record as stored: integer key, timestamps, native lists and text.
TARGET_RECORD = StructType([StructField(f, _typed_type(f)) for f in RECORD_FIELDS])
# The current-state table: the typed record plus the run that last wrote it.
TARGET_TABLE = StructType(TARGET_RECORD.fields + [StructField("loaded_ds", DateType())])
# A record in flat files: all 43 fields as text.
FLAT_RECORD = StructType([StructField(f, StringType()) for f in RECORD_FIELDS])

TARGET_COLUMNS = RECORD_FIELDS + ["loaded_ds"]
