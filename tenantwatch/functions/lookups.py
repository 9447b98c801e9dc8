"""Static lookup data for the housing-complaint pipeline.

These values define the published categories and labels, so they are kept
here as plain data, in their natural order, and turned into Spark
expressions by :mod:`tenantwatch.functions.expressions`.
"""

from __future__ import annotations

# Complaint categories: each category with the exact lowercase complaint
# types that belong to it. Lists are disjoint; anything else is OTHER.
COMPLAINT_CATEGORIES: dict[str, tuple[str, ...]] = {
    "HEAT_ISSUE": ("heat/hot water", "heating"),
    "WATER_LEAK": ("water leak", "water drainage"),
    "PLUMBING_ISSUE": ("plumbing", "general construction/plumbing", "boilers", "boiler"),
    "BUILDING_CONDITION": ("building condition", "structural", "unstable building", "building/use"),
    "ELECTRICAL_ISSUE": ("electric", "electrical", "no power"),
    "MOLD": ("mold",),
    "ELEVATOR": ("elevator",),
    "PAINT_PLASTER": ("paint - plaster", "paint/plaster"),
    "DOOR_WINDOW": ("door/window",),
    "SAFETY": (
        "safety",
        "construction safety enforcement",
        "facade insp safety pgm",
        "best/site safety",
        "scaffold safety",
    ),
    "CONSTRUCTION": ("construction", "general construction", "interior demo"),
    "MISC": (
        "miscellaneous categories",
        "quality of life",
        "lost property",
        "maintenance or facility",
        "forms",
        "outside building",
        "dob posted notice or order",
        "traffic signal condition",
        "borough office",
        "building marshal's office",
        "building marshals office",
    ),
    "INVESTIGATION": (
        "dept of investigations",
        "investigations and discipline (iad)",
        "forensic engineering",
        "executive inspections",
        "special projects inspection team (spit)",
        "special enforcement",
        "special operations",
        "ahv inspection unit",
        "special natural area district (snad)",
        "sustainability enforcement",
    ),
    "APPLIANCE": ("appliance",),
    "FLOORING_STAIRS": ("flooring/stairs",),
    "UNSANITARY_CONDITION": ("unsanitary condition",),
    "EVICTION_LITERATURE": ("hpd literature request",),
}
DEFAULT_CATEGORY = "OTHER"

# Borough aliases: short forms mapped to the full upper-case borough name.
BOROUGH_ALIASES: dict[str, str] = {
    "BK": "BROOKLYN",
    "BKLYN": "BROOKLYN",
    "MN": "MANHATTAN",
    "BX": "BRONX",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}
BOROUGHS: tuple[str, ...] = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Tax-lot land-use codes "1".."11" and their labels; anything else is Unknown.
LANDUSE_LABELS: dict[str, str] = {
    "1": "One & Two Family Buildings",
    "2": "Multi-Family Walk-Up Buildings",
    "3": "Multi-Family Elevator Buildings",
    "4": "Mixed Residential & Commercial Buildings",
    "5": "Commercial & Office Buildings",
    "6": "Industrial & Manufacturing",
    "7": "Transportation & Utility",
    "8": "Public Facilities & Institutions",
    "9": "Open Space & Outdoor Recreation",
    "10": "Parking Facilities",
    "11": "Vacant Land",
}
UNKNOWN = "Unknown"

# Timestamp text formats of the raw sources.
US_TIMESTAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]"

# Tax-lot key width.
BBL_WIDTH = 10

# Lot columns that collide with request columns and get a suffix before joins.
LOT_COLLIDING_COLUMNS: tuple[str, ...] = (
    "bbl",
    "latitude",
    "longitude",
    "community_board",
    "borough",
    "landmark",
)

# The 37 master columns, in published order.
MASTER_COLUMNS: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "created_date_stand",
    "closed_date_stand",
    "complaint_type",
    "descriptor",
    "complaint_category",
    "status",
    "validation",
    "borough",
    "incident_zip",
    "city",
    "latitude",
    "longitude",
    "bbl",
    "tax_block",
    "tax_lot",
    "landuse",
    "landuse_category",
    "bldgclass",
    "ownertype",
    "ownername",
    "lotarea",
    "bldgarea",
    "resarea",
    "comarea",
    "unitsres",
    "unitstotal",
    "numfloors",
    "yearbuilt",
    "yearalter1",
    "yearalter2",
    "zonedist1",
    "overlay1",
    "lot_latitude",
    "lot_longitude",
)

# Master columns dropped from Silver (raw date text, owner, zoning, lot coordinates).
SILVER_DROPPED_COLUMNS: tuple[str, ...] = (
    "created_date",
    "closed_date",
    "ownertype",
    "ownername",
    "lot_latitude",
    "lot_longitude",
    "zonedist1",
    "overlay1",
    "bbl_standard",
    "descriptor",
)

# The 39 Silver columns, in published order.
SILVER_COLUMNS: tuple[str, ...] = (
    "borough",
    "complaint_category",
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "status",
    "validation",
    "incident_zip",
    "city",
    "latitude",
    "longitude",
    "bbl",
    "tax_block",
    "tax_lot",
    "landuse",
    "landuse_category",
    "bldgclass",
    "lotarea",
    "bldgarea",
    "resarea",
    "comarea",
    "unitsres",
    "unitstotal",
    "numfloors",
    "yearbuilt",
    "yearalter1",
    "yearalter2",
    "total_complaints",
    "validated_complaints",
    "validation_rate",
    "total_projects",
    "total_affordable_units",
    "avg_units_per_project",
    "resolution_time",
    "building_age",
    "avg_resolution_time",
    "top5_complaint_in_borough",
    "avg_building_age",
)

# Gold fills: text columns that get Unknown, numeric columns that get 0.
GOLD_TEXT_FILL: tuple[str, ...] = (
    "borough",
    "complaint_category",
    "complaint_type",
    "status",
    "incident_zip",
    "city",
    "landuse",
    "landuse_category",
    "bldgclass",
)
GOLD_NUMERIC_FILL: tuple[str, ...] = (
    "total_projects",
    "total_affordable_units",
    "avg_units_per_project",
    "total_complaints",
    "validated_complaints",
    "validation",
    "resolution_time",
    "building_age",
    "avg_resolution_time",
    "avg_building_age",
    "lotarea",
    "bldgarea",
    "resarea",
    "comarea",
    "unitsres",
    "unitstotal",
    "numfloors",
)

# Validation labels of Gold.
VALIDATION_LABELS: dict[int, str] = {1: "Legal Violation", 0: "Non-Legal Violation"}

# Lot measures stored as numbers in text.
LOT_MEASURES: tuple[str, ...] = (
    "lotarea",
    "bldgarea",
    "resarea",
    "comarea",
    "unitsres",
    "unitstotal",
    "numfloors",
)
