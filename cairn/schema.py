"""Column lists, schemas and default parameters of the trail catalogue."""

from __future__ import annotations

# The 22 categorical attributes, in the block order of the feature vector.
CATEGORICAL = (
    "access", "manager", "seasonal_1", "seasonal_2", "seasonal_3", "seasonalit",
    "surface", "type", "atv", "bike", "dogs", "groomed", "highway_ve", "hiking",
    "horse", "motorcycle", "ohv_gt_50", "oneway", "plowed", "ski", "snowmobile",
    "snowshoe",
)

# Columns that may hold a trail's name; a liked name matches any of them.
NAME_COLUMNS = ("name", "name_1", "name_2", "name_3")

# The 42 feature properties of a delivered GeoJSON feature, with their types.
PROPERTIES_DDL = (
    "EDIT_DATE string, INPUT_DATE string, access string, atv string, bike string, "
    "dogs string, feature_id string, groomed string, groomer_ur string, "
    "highway_ve string, hiking string, horse string, length_mi_ double, "
    "manager string, max_elevat double, min_elevat double, motorcycle string, "
    "name string, name_1 string, name_2 string, name_3 string, ohv_gt_50 string, "
    "oneway string, place_id bigint, place_id_1 bigint, place_id_2 bigint, "
    "place_id_3 bigint, plowed string, seasonal_1 string, seasonal_2 string, "
    "seasonal_3 string, seasonalit string, ski string, snowmobile string, "
    "snowshoe string, surface string, trail_nu_1 string, trail_num string, "
    "trail_num1 string, trail_num_ string, type string, url string"
)

PROPERTY_NAMES = tuple(f.split()[0] for f in PROPERTIES_DDL.split(", "))

# Flat catalogue table: the properties plus the geometry as GeoJSON text.
CATALOGUE_DDL = PROPERTIES_DDL + ", geometry string"

# Columns of a recommendation result, in output order.
RESULT_COLUMNS = (
    "feature_id", "name", "name_1", "name_2", "name_3", "place_id", "access",
    "bike", "dogs", "hiking", "horse", "surface", "length_mi_", "min_elevat",
    "max_elevat",
)

# Default request: two liked trails and the user's fixed location.
DEFAULT_NAMES = ("Bristlecone Divide Trail", "Granite Ridge Trail")
DEFAULT_ORIGIN = (-105.084648, 40.575405)  # lon, lat
DEFAULT_OPTIMAL_TEMP = 60

# Funnel cut sizes: similarity, length gap, elevation-gain gap, distance.
DEFAULT_CUTS = (1000, 100, 50, 10)

# Edge of a weather forecast grid cell, in degrees.
GRID_CELL_DEG = 0.05

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.0

METRES_PER_MILE = 1609.344

# Coordinate reference systems accepted for the catalogue (UTM zone 13N).
ACCEPTED_CRS_NAMES = ("EPSG:26913", "urn:ogc:def:crs:EPSG::26913")
