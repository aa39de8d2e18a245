"""The radio-base-station model: layouts, warehouse schemas and seeds.

Everything that is specific to the station inventory lives here as data, so
the operators stay schema-agnostic and a new country feed is a new
``FeedLayout`` rather than new code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Validity bounds of lookup members and the open end of a current version.
VALID_FROM = _dt.date(1990, 1, 1)
OPEN_END = _dt.date(2040, 12, 31)

# Constant lineage stamped on every fact row by the loads.
FACT_BATCH_KEY = "empty"
FACT_SOURCE_OBJECT_KEY = "Empty"
FACT_SOURCE_SYSTEM_KEY = 3
DIMENSION_SOURCE_OBJECT_KEY = "Empty"

# The placeholder station name used for planned sites.
PLACEHOLDER_NAME = "TBD"

# Canonical 36-column daily snapshot: (name, type). Positions are 1-based in
# the docs; list index + 1 here.
CANONICAL_COLUMNS: list[tuple[str, str]] = [
    ("Date", "date"),
    ("CountryCode", "string"),
    ("AnalyticsRBSKey", "string"),
    ("RBSCode", "string"),
    ("RBSName", "string"),
    ("ConstructionDate", "date"),
    ("ServiceEffectiveDate", "date"),
    ("ServiceEndDate", "date"),
    ("RetirementDate", "date"),
    ("FunctionalStatus", "string"),
    ("VendorName", "string"),
    ("TechnologyCode", "string"),
    ("SiteID", "string"),
    ("SiteName", "string"),
    ("AnalyticsControllerKey", "string"),
    ("ControllerName", "string"),
    ("CVECode", "string"),
    ("CVEName", "string"),
    ("Category", "string"),
    ("StructureType", "string"),
    ("Role", "string"),
    ("Territory", "string"),
    ("Department", "string"),
    ("Municipality", "string"),
    ("Latitude", "float"),
    ("Longitude", "float"),
    ("MetersAboveSeaLevel", "float"),
    ("ElectricalAccountNumber", "string"),
    ("ElectricalVendor", "string"),
    ("ElectricalEnergySource", "string"),
    ("SiteOwner", "string"),
    ("SharedSite", "string"),
    ("OwnershipStatus", "string"),
    ("Operator", "string"),
    ("SymbolPowerSaving", "string"),
    ("DatePartKey", "string"),
]
CANONICAL_NAMES = [name for name, _ in CANONICAL_COLUMNS]
CANONICAL_TYPES = dict(CANONICAL_COLUMNS)

# GT's short source names for canonical positions 1-35, in order.
GT_SOURCE_NAMES = [
    "ppn_dt", "cntry_cd", "rbs_key", "rbs_cd", "rbs_nm", "rbs_cnstr_dt", "bgn_svc_dt",
    "end_svc_dt", "retm_dt", "rbs_st_nm", "vndr_nm", "tchnlgy_cd", "site_cd", "site_nm",
    "cntlr_key", "cntrl_nm", "cve_cd", "cve_nm", "bts_ctgry_nm", "stc_tp_nm", "role_nm",
    "terr_nm", "dept_nm", "mncp_nm", "ltt", "lgt", "mamsl", "elc_ac_cd", "elc_vndr_nm",
    "elc_eng_src_nm", "own_nm", "shr_f", "own_st_nm", "opr_nm", "symb_pwr_svg_f",
]

# Canonical snapshot name -> tracking-fact name.
FACT_NAMES = {
    "Date": "FCT_DT",
    "CountryCode": "CNTRY_CD",
    "AnalyticsRBSKey": "RBS_ANL_CD",
    "RBSCode": "RBS_CD",
    "RBSName": "RBS_NM",
    "ConstructionDate": "RBS_CNSTR_DT",
    "ServiceEffectiveDate": "RBS_EFF_DT",
    "ServiceEndDate": "RBS_END_DT",
    "RetirementDate": "RBS_RETM_DT",
    "FunctionalStatus": "FUNC_ST_NM",
    "VendorName": "VNDR_NM",
    "TechnologyCode": "TCHNLGY_CD",
    "SiteID": "SITE_ID",
    "SiteName": "SITE_NM",
    "AnalyticsControllerKey": "CNTLR_ANL_CD",
    "ControllerName": "CNTLR_NM",
    "CVECode": "CVE_CD",
    "CVEName": "CVE_NM",
    "Category": "CGY_NM",
    "StructureType": "STC_TP_NM",
    "Role": "ROLE_NM",
    "Territory": "TERR_NM",
    "Department": "DEPT_NM",
    "Municipality": "MNCP_NM",
    "Latitude": "LTT",
    "Longitude": "LGT",
    "MetersAboveSeaLevel": "MAMSL",
    "ElectricalAccountNumber": "ELC_AC_CD",
    "ElectricalVendor": "ELC_VNDR_NM",
    "ElectricalEnergySource": "ELC_ENG_SRC_NM",
    "SiteOwner": "OWN_NM",
    "SharedSite": "SHR_F",
    "OwnershipStatus": "OWN_ST_NM",
    "Operator": "OPR_NM",
    "SymbolPowerSaving": "SYMB_PWR_SVG_F",
    "DatePartKey": "DatePartKey",
}

# The 34 fingerprinted attributes, in tracking-fact order (the hash order).
HASH_COLUMNS = [
    "RBS_CD", "RBS_ANL_CD", "RBS_NM", "RBS_CNSTR_DT", "RBS_EFF_DT", "RBS_END_DT",
    "RBS_RETM_DT", "FUNC_ST_NM", "VNDR_NM", "TCHNLGY_CD", "SITE_ID", "SITE_NM",
    "CNTLR_KEY", "CNTLR_NM", "CNTLR_ANL_CD", "CVE_CD", "CVE_NM", "CGY_NM", "STC_TP_NM",
    "ROLE_NM", "TERR_NM", "DEPT_NM", "MNCP_NM", "LTT", "LGT", "MAMSL", "ELC_AC_CD",
    "ELC_VNDR_NM", "ELC_ENG_SRC_NM", "OWN_NM", "SHR_F", "OWN_ST_NM", "OPR_NM",
    "SYMB_PWR_SVG_F",
]

_DATE_ATTRIBUTES = {"RBS_CNSTR_DT", "RBS_EFF_DT", "RBS_END_DT", "RBS_RETM_DT"}
_FLOAT_ATTRIBUTES = {"LTT", "LGT", "MAMSL"}


def _attribute_type(name: str) -> T.DataType:
    if name in _DATE_ATTRIBUTES:
        return T.DateType()
    if name in _FLOAT_ATTRIBUTES:
        return T.FloatType()
    return T.StringType()


# Key and lineage columns of the tracking fact, before the attributes.
FACT_KEY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("FCT_DT_KEY", T.StringType()),
    ("FCT_DT", T.DateType()),
    ("RBS_KEY", T.StringType()),
    ("CNTRY_KEY", T.LongType()),
    ("CNTRY_CD", T.StringType()),
    ("BTCH_KEY", T.StringType()),
    ("PPN_DT", T.DateType()),
    ("SRC_STM_KEY", T.LongType()),
    ("SRC_OBJ_KEY", T.StringType()),
    ("UNQ_ID_SRC_STM", T.StringType()),
    ("CNTRL_HASH", T.StringType()),
]

FACT_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in FACT_KEY_COLUMNS]
    + [T.StructField(n, _attribute_type(n)) for n in HASH_COLUMNS]
    + [T.StructField("DatePartKey", T.StringType())]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# The fact is stored in one directory per day, then per country.
FACT_PARTITION_COLUMNS = ["DatePartKey", "CNTRY_CD"]

# Dimension attributes: the fact's 34, with CNTLR_NM published as CNTLR_CD and
# the electrical energy source placed before the electrical vendor.
DIMENSION_ATTRIBUTES = [
    "RBS_CD", "RBS_ANL_CD", "RBS_NM", "RBS_CNSTR_DT", "RBS_EFF_DT", "RBS_END_DT",
    "RBS_RETM_DT", "FUNC_ST_NM", "VNDR_NM", "TCHNLGY_CD", "SITE_ID", "SITE_NM",
    "CNTLR_KEY", "CNTLR_CD", "CNTLR_ANL_CD", "CVE_CD", "CVE_NM", "CGY_NM", "STC_TP_NM",
    "ROLE_NM", "TERR_NM", "DEPT_NM", "MNCP_NM", "LTT", "LGT", "MAMSL", "ELC_AC_CD",
    "ELC_ENG_SRC_NM", "ELC_VNDR_NM", "OWN_NM", "SHR_F", "OWN_ST_NM", "OPR_NM",
    "SYMB_PWR_SVG_F",
]

DIMENSION_KEY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("RBS_KEY", T.StringType()),
    ("CNTRY_KEY", T.LongType()),
    ("BTCH_KEY", T.StringType()),
    ("PPN_DT", T.DateType()),
    ("LAST_UDT_DT", T.DateType()),
    ("SRC_STM_KEY", T.StringType()),
    ("SRC_OBJ_KEY", T.StringType()),
    ("UNQ_ID_SRC_STM", T.StringType()),
    ("CNTRL_HASH", T.StringType()),
    ("EFF_DT", T.DateType()),
    ("END_DT", T.DateType()),
    ("ACTV_F", T.StringType()),
    ("LAST_FCT_DT_KEY", T.IntegerType()),
]

DIMENSION_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in DIMENSION_KEY_COLUMNS]
    + [
        T.StructField(n, _attribute_type("CNTLR_NM" if n == "CNTLR_CD" else n))
        for n in DIMENSION_ATTRIBUTES
    ]
)
DIMENSION_COLUMNS = DIMENSION_SCHEMA.fieldNames()

# Fact attribute -> dimension attribute where the name changes.
DIMENSION_RENAMES = {"CNTLR_NM": "CNTLR_CD"}

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("CNTRY_KEY", T.LongType()),
        T.StructField("BTCH_KEY", T.LongType()),
        T.StructField("PPN_DT", T.DateType()),
        T.StructField("SRC_STM_KEY", T.LongType()),
        T.StructField("SRC_OBJ_KEY", T.LongType()),
        T.StructField("UNQ_ID_SRC_STM", T.StringType()),
        T.StructField("CNTRL_MD5", T.StringType()),
        T.StructField("EFF_DT", T.DateType()),
        T.StructField("END_DT", T.DateType()),
        T.StructField("CNTRY_CD", T.StringType()),
        T.StructField("CNTRY_SHRT_NM", T.StringType()),
        T.StructField("CNTRY_NM", T.StringType()),
        T.StructField("MBL_CNTRY_CD", T.StringType()),
        T.StructField("RGN_CD", T.StringType()),
        T.StructField("RGN_NM", T.StringType()),
    ]
)

SOURCE_SYSTEM_SCHEMA = T.StructType(
    [
        T.StructField("SRC_STM_KEY", T.LongType()),
        T.StructField("PPN_DT", T.DateType()),
        T.StructField("UNQ_ID_SRC_STM", T.StringType()),
        T.StructField("CNTRL_MD5", T.StringType()),
        T.StructField("EFF_DT", T.DateType()),
        T.StructField("END_DT", T.DateType()),
        T.StructField("SRC_STM_CD", T.StringType()),
        T.StructField("SRC_STM_NM", T.StringType()),
        T.StructField("IP_ADR_DD", T.StringType()),
        T.StructField("SRC_STM_UNIT_NM", T.StringType()),
    ]
)

SOURCE_OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("SRC_OBJ_KEY", T.LongType()),
        T.StructField("PPN_DT", T.DateType()),
        T.StructField("SRC_STM_KEY", T.LongType()),
        T.StructField("UNQ_ID_SRC_STM", T.StringType()),
        T.StructField("CNTRL_MD5", T.StringType()),
        T.StructField("EFF_DT", T.DateType()),
        T.StructField("END_DT", T.DateType()),
        T.StructField("SRC_OBJ_CD", T.StringType()),
        T.StructField("SRC_OBJ_NM", T.StringType()),
        T.StructField("SRC_OBJ_LNG_NM", T.StringType()),
        T.StructField("SRC_STREAM_NM", T.StringType()),
        T.StructField("NODE_NO", T.FloatType()),
        T.StructField("SRC_TP_CD", T.StringType()),
        T.StructField("SRC_TP_NM", T.StringType()),
    ]
)

# Batch-audit dimension: 31 text columns. An audited load appends one row per
# feed and day with its record counts.
BATCH_AUDIT_COLUMNS = [
    "BTCH_KEY", "CNTRY_KEY", "PPN_DT", "LAST_UDT_DT", "SRC_STM_KEY", "SRC_OBJ_KEY",
    "UNQ_ID_SRC_STM", "EFF_DT", "END_DT", "BTCH_TP_NM", "BTCH_VER_CD", "BTCH_ST_CD",
    "PRN_BTCH_KEY", "EXEC_CD", "EXEC_ST_CD", "EXEC_CMNT", "EXEC_ERR_CMNT", "EMPE_CD",
    "NOTF_F", "NBR_RCRD_SRC", "NBR_RCRD_PCS", "NBR_RCRD_ISRT", "NBR_RCRD_UDT",
    "NBR_RCRD_DEL", "NBR_RCRD_RJCT", "PRD_EFF_DT", "PRD_END_DT", "ORIG_FILE_PATH_NM",
    "DST_FILE_PATH_NM", "FILE_NM", "ZON_NM",
]
BATCH_AUDIT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in BATCH_AUDIT_COLUMNS])

# Seed members of the source-system dimension: key, unique id, code, name.
SOURCE_SYSTEM_SEEDS = [
    (-2, "N/A", "N/A", "Not Applicable"),
    (-1, "TBD", "TBD", "To Be Determined"),
    (0, "STD", "STD", "Standard Value"),
    (1, "N/A", "1", "CDW"),
    (2, "N/A", "2", "FTP"),
    (3, "N/A", "3", "AWS"),
]

# Seed members of the source-object dimension: key, unique id, code, name.
# Member 0's short name carries two trailing spaces.
SOURCE_OBJECT_SEEDS = [
    (-2, "N/A", "N/A", "Not Applicable"),
    (-1, "TBD", "TBD", "To Be Determined"),
    (0, "STD", "STD", "Standard Value  "),
]


@dataclass(frozen=True)
class FeedLayout:
    """How one country feed maps onto the canonical snapshot.

    ``by_name`` maps canonical names to source column names; ``by_position``
    binds canonical positions to the source's own columns in order.
    ``derive_partition_key`` builds ``DatePartKey`` from the date instead of
    taking it from the source.
    """

    feed: str
    table: str
    by_name: dict[str, str] = field(default_factory=dict)
    by_position: int = 0
    derive_partition_key: bool = False
    # Source column names the load must find; empty when binding by position.
    expected_names: tuple[str, ...] = ()


BO_LAYOUT = FeedLayout(
    feed="BO",
    table="bo_station_feed",
    # BO names every canonical column itself, but the controller's analytics
    # key is filled from the site name.
    by_name={**{n: n for n in CANONICAL_NAMES}, "AnalyticsControllerKey": "SiteName"},
    expected_names=tuple(CANONICAL_NAMES),
)

GT_LAYOUT = FeedLayout(
    feed="GT",
    table="gt_station_feed",
    by_name=dict(zip(CANONICAL_NAMES[:35], GT_SOURCE_NAMES)),
    derive_partition_key=True,
    expected_names=tuple(GT_SOURCE_NAMES),
)

HN_LAYOUT = FeedLayout(feed="HN", table="hn_station_feed", by_position=36)

FEED_LAYOUTS = {layout.feed: layout for layout in (BO_LAYOUT, GT_LAYOUT, HN_LAYOUT)}
