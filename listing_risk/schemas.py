"""Declared schemas of the bronze, silver and gold layers.

Schemas are declared rather than inferred: inference types an all-null field as a string, an
empty array as ``array<string>``, and fails outright on an empty folder.
"""

from pyspark.sql import types as T

# One listing record as the scraper saves it, one JSON object per card.
LISTING_RECORD = T.StructType(
    [
        T.StructField("price_str", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("fsa", T.StringType()),
        T.StructField("description_text", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTING_RECORD.fields]

# The daily-record properties the silver build reads from a climate response.
OBSERVATION_PROPERTIES = T.StructType(
    [
        T.StructField("STN_ID", T.LongType()),
        T.StructField("LOCAL_YEAR", T.LongType()),
        T.StructField("MAX_TEMPERATURE", T.DoubleType()),
        T.StructField("MIN_TEMPERATURE", T.DoubleType()),
        T.StructField("TOTAL_PRECIPITATION", T.DoubleType()),
    ]
)

# A climate response reduced to what the silver build needs: one struct per station-day.
CLIMATE_DOCUMENT = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(T.StructType([T.StructField("properties", OBSERVATION_PROPERTIES)])),
        )
    ]
)

# A whole daily-climate response as the weather service returns it, every field declared.
CLIMATE_RESPONSE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("numberMatched", T.LongType()),
        T.StructField("numberReturned", T.LongType()),
        T.StructField("timeStamp", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("id", T.StringType()),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                                ]
                            ),
                        ),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("STN_ID", T.LongType()),
                                    T.StructField("STATION_NAME", T.StringType()),
                                    T.StructField("CLIMATE_IDENTIFIER", T.StringType()),
                                    T.StructField("PROVINCE_CODE", T.StringType()),
                                    T.StructField("LOCAL_DATE", T.StringType()),
                                    T.StructField("LOCAL_YEAR", T.LongType()),
                                    T.StructField("LOCAL_MONTH", T.LongType()),
                                    T.StructField("LOCAL_DAY", T.LongType()),
                                    T.StructField("MAX_TEMPERATURE", T.DoubleType()),
                                    T.StructField("MAX_TEMPERATURE_FLAG", T.StringType()),
                                    T.StructField("MIN_TEMPERATURE", T.DoubleType()),
                                    T.StructField("MIN_TEMPERATURE_FLAG", T.StringType()),
                                    T.StructField("MEAN_TEMPERATURE", T.DoubleType()),
                                    T.StructField("TOTAL_PRECIPITATION", T.DoubleType()),
                                    T.StructField("TOTAL_PRECIPITATION_FLAG", T.StringType()),
                                    T.StructField("TOTAL_RAIN", T.DoubleType()),
                                    T.StructField("TOTAL_SNOW", T.DoubleType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("price", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("fsa", T.StringType()),
        T.StructField("description_text", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("avg_max_temp", T.DoubleType()),
        T.StructField("total_annual_precip", T.DoubleType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = T.StructType(SILVER.fields + [T.StructField("climate_red_flags", T.StringType())])

GOLD_COLUMNS = [f.name for f in GOLD.fields]

MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])

MESSAGES = T.ArrayType(MESSAGE)

# One listing card parsed from a stored result page.
CARD = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("address_text", T.StringType()),
        T.StructField("card_text", T.StringType()),
    ]
)

PAGE_CARD_COUNT = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("cards", T.LongType())]
)
