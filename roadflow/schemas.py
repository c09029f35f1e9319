"""Names, labels and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven measures in star-schema order (fact table, enriched readings, outlier passes).
MEASURES = (
    "traffic_volume",
    "traffic_speed",
    "traffic_density",
    "travel_time",
    "delay_reduction",
    "queue_length_reduction",
    "emission_levels",
)

# The seven measures in feed and message order.
FEED_MEASURES = (
    "traffic_volume",
    "traffic_speed",
    "traffic_density",
    "travel_time",
    "delay_reduction",
    "emission_levels",
    "queue_length_reduction",
)

# Measures that must be present and non-negative for a reading to be valid.
CHECKED_MEASURES = ("traffic_volume", "traffic_speed", "traffic_density", "travel_time", "emission_levels")

# Dimension labels, in the order that fixes their ids 1..n.
WEATHER_LABELS = ("Clear", "Rain", "Snow", "Fog", "Extreme")
INCIDENT_LABELS = ("No Incident", "Minor", "Major")
CONGESTION_LABELS = ("Low", "Medium", "High")

# Peak periods: hour ranges, both ends inclusive.
MORNING_PEAK = ("Morning Peak", 7, 9)
EVENING_PEAK = ("Evening Peak", 16, 18)
OFF_PEAK = "Off Peak"

LOW_SPEED_THRESHOLD = 5.0
ALERT_TYPE = "Congestion: Low Speed"

# Raw feed column -> typed column, for the columns the jobs read.
FEED_COLUMNS = {
    "Row_Id": "row_id",
    "Sensor_Id": "sensor_id",
    "Timestamp": "timestamp",
    "Traffic_Volume": "traffic_volume",
    "Traffic_Speed": "traffic_speed",
    "Traffic_Density": "traffic_density",
    "Travel_Time": "travel_time",
    "Delay_Reduction": "delay_reduction",
    "Emission_Levels": "emission_levels",
    "Queue_Length_Reduction": "queue_length_reduction",
    "Weather_Conditions": "weather_conditions",
    "Traffic_Incidents": "traffic_incidents",
    "Congestion_Level": "congestion_level",
    "Number_of_Lanes": "number_of_lanes",
    "Population_Density": "population_density",
}

# Keys of a sensor message and the measure each one carries.
MESSAGE_MEASURE_KEYS = {
    "Traffic_Volume": "traffic_volume",
    "Traffic_Speed": "traffic_speed",
    "Traffic_Density": "traffic_density",
    "Travel_Time": "travel_time",
    "Delay_Reduction": "delay_reduction",
    "Emission_Levels": "emission_levels",
    "Queue_Length_Reduction": "queue_length_reduction",
}

TYPED_READINGS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in FEED_MEASURES],
        T.StructField("weather_conditions", T.StringType()),
        T.StructField("traffic_incidents", T.StringType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("number_of_lanes", T.IntegerType()),
        T.StructField("population_density", T.DoubleType()),
    ]
)

FACT_TRAFFIC = T.StructType(
    [
        T.StructField("traffic_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("weather_id", T.LongType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("congestion_id", T.LongType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)

DIM_TIME = T.StructType(
    [
        T.StructField("time_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)

DIM_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("number_of_lanes", T.IntegerType()),
        T.StructField("population_density", T.DoubleType()),
    ]
)

DIM_WEATHER = T.StructType([T.StructField("weather_id", T.LongType()), T.StructField("weather_condition", T.StringType())])
DIM_INCIDENT = T.StructType([T.StructField("incident_id", T.LongType()), T.StructField("incident_type", T.StringType())])
DIM_CONGESTION = T.StructType(
    [T.StructField("congestion_id", T.LongType()), T.StructField("congestion_level", T.StringType())]
)

STAR_SCHEMAS = {
    "dim_weather": DIM_WEATHER,
    "dim_incident": DIM_INCIDENT,
    "dim_congestion": DIM_CONGESTION,
    "dim_time": DIM_TIME,
    "dim_location": DIM_LOCATION,
    "fact_traffic": FACT_TRAFFIC,
}

ENRICHED_COLUMNS = (
    "traffic_id",
    "timestamp",
    "hour",
    "peak_category",
    "day_of_week",
    "weather_condition",
    "incident_type",
    "number_of_lanes",
    "population_density",
    "congestion_level",
    *MEASURES,
    "vehicles_per_unit_density",
    "total_emissions_estimate",
)

ENRICHED = T.StructType(
    [
        T.StructField("traffic_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("peak_category", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("incident_type", T.StringType()),
        T.StructField("number_of_lanes", T.IntegerType()),
        T.StructField("population_density", T.DoubleType()),
        T.StructField("congestion_level", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("vehicles_per_unit_density", T.DoubleType()),
        T.StructField("total_emissions_estimate", T.DoubleType()),
    ]
)

# Records of a sensor topic, as a Kafka source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
