-- One day (2024-03-15) of the BO feed as tracking-fact rows; conflicting station-days held back.
WITH conformed AS (
    SELECT CAST(Date AS DATE) AS Date,
           CAST(CountryCode AS VARCHAR) AS CountryCode,
           CAST(AnalyticsRBSKey AS VARCHAR) AS AnalyticsRBSKey,
           CAST(RBSCode AS VARCHAR) AS RBSCode,
           CAST(RBSName AS VARCHAR) AS RBSName,
           CAST(ConstructionDate AS DATE) AS ConstructionDate,
           CAST(ServiceEffectiveDate AS DATE) AS ServiceEffectiveDate,
           CAST(ServiceEndDate AS DATE) AS ServiceEndDate,
           CAST(RetirementDate AS DATE) AS RetirementDate,
           CAST(FunctionalStatus AS VARCHAR) AS FunctionalStatus,
           CAST(VendorName AS VARCHAR) AS VendorName,
           CAST(TechnologyCode AS VARCHAR) AS TechnologyCode,
           CAST(SiteID AS VARCHAR) AS SiteID,
           CAST(SiteName AS VARCHAR) AS SiteName,
           CAST(SiteName AS VARCHAR) AS AnalyticsControllerKey,
           CAST(ControllerName AS VARCHAR) AS ControllerName,
           CAST(CVECode AS VARCHAR) AS CVECode,
           CAST(CVEName AS VARCHAR) AS CVEName,
           CAST(Category AS VARCHAR) AS Category,
           CAST(StructureType AS VARCHAR) AS StructureType,
           CAST(Role AS VARCHAR) AS Role,
           CAST(Territory AS VARCHAR) AS Territory,
           CAST(Department AS VARCHAR) AS Department,
           CAST(Municipality AS VARCHAR) AS Municipality,
           CAST(Latitude AS FLOAT) AS Latitude,
           CAST(Longitude AS FLOAT) AS Longitude,
           CAST(MetersAboveSeaLevel AS FLOAT) AS MetersAboveSeaLevel,
           CAST(ElectricalAccountNumber AS VARCHAR) AS ElectricalAccountNumber,
           CAST(ElectricalVendor AS VARCHAR) AS ElectricalVendor,
           CAST(ElectricalEnergySource AS VARCHAR) AS ElectricalEnergySource,
           CAST(SiteOwner AS VARCHAR) AS SiteOwner,
           CAST(SharedSite AS VARCHAR) AS SharedSite,
           CAST(OwnershipStatus AS VARCHAR) AS OwnershipStatus,
           CAST(Operator AS VARCHAR) AS Operator,
           CAST(SymbolPowerSaving AS VARCHAR) AS SymbolPowerSaving,
           CAST(DatePartKey AS VARCHAR) AS DatePartKey,
           'BO' AS source_feed
    FROM bo_station_feed
),
fact AS (
    SELECT DISTINCT
           strftime(s.Date, '%Y%m%d') AS FCT_DT_KEY,
           s.Date AS FCT_DT,
           s.CountryCode || '-' || s.RBSName AS RBS_KEY,
           CAST(c.CNTRY_KEY AS BIGINT) AS CNTRY_KEY,
           s.CountryCode AS CNTRY_CD,
           'empty' AS BTCH_KEY,
           s.Date AS PPN_DT,
           CAST(3 AS BIGINT) AS SRC_STM_KEY,
           'Empty' AS SRC_OBJ_KEY,
           s.CountryCode || '-' || s.RBSName AS UNQ_ID_SRC_STM,
           sha256(concat_ws('', CAST(s.RBSCode AS VARCHAR), CAST(s.AnalyticsRBSKey AS VARCHAR), CAST(s.RBSName AS VARCHAR), CAST(s.ConstructionDate AS VARCHAR), CAST(s.ServiceEffectiveDate AS VARCHAR), CAST(s.ServiceEndDate AS VARCHAR), CAST(s.RetirementDate AS VARCHAR), CAST(s.FunctionalStatus AS VARCHAR), CAST(s.VendorName AS VARCHAR), CAST(s.TechnologyCode AS VARCHAR), CAST(s.SiteID AS VARCHAR), CAST(s.SiteName AS VARCHAR), CAST(s.CountryCode || '-' || s.ControllerName AS VARCHAR), CAST(s.ControllerName AS VARCHAR), CAST(s.AnalyticsControllerKey AS VARCHAR), CAST(s.CVECode AS VARCHAR), CAST(s.CVEName AS VARCHAR), CAST(s.Category AS VARCHAR), CAST(s.StructureType AS VARCHAR), CAST(s.Role AS VARCHAR), CAST(s.Territory AS VARCHAR), CAST(s.Department AS VARCHAR), CAST(s.Municipality AS VARCHAR), CAST(s.Latitude AS VARCHAR), CAST(s.Longitude AS VARCHAR), CAST(s.MetersAboveSeaLevel AS VARCHAR), CAST(s.ElectricalAccountNumber AS VARCHAR), CAST(s.ElectricalVendor AS VARCHAR), CAST(s.ElectricalEnergySource AS VARCHAR), CAST(s.SiteOwner AS VARCHAR), CAST(s.SharedSite AS VARCHAR), CAST(s.OwnershipStatus AS VARCHAR), CAST(s.Operator AS VARCHAR), CAST(s.SymbolPowerSaving AS VARCHAR))) AS CNTRL_HASH,
           s.RBSCode AS RBS_CD,
           s.AnalyticsRBSKey AS RBS_ANL_CD,
           s.RBSName AS RBS_NM,
           s.ConstructionDate AS RBS_CNSTR_DT,
           s.ServiceEffectiveDate AS RBS_EFF_DT,
           s.ServiceEndDate AS RBS_END_DT,
           s.RetirementDate AS RBS_RETM_DT,
           s.FunctionalStatus AS FUNC_ST_NM,
           s.VendorName AS VNDR_NM,
           s.TechnologyCode AS TCHNLGY_CD,
           s.SiteID AS SITE_ID,
           s.SiteName AS SITE_NM,
           s.CountryCode || '-' || s.ControllerName AS CNTLR_KEY,
           s.ControllerName AS CNTLR_NM,
           s.AnalyticsControllerKey AS CNTLR_ANL_CD,
           s.CVECode AS CVE_CD,
           s.CVEName AS CVE_NM,
           s.Category AS CGY_NM,
           s.StructureType AS STC_TP_NM,
           s.Role AS ROLE_NM,
           s.Territory AS TERR_NM,
           s.Department AS DEPT_NM,
           s.Municipality AS MNCP_NM,
           s.Latitude AS LTT,
           s.Longitude AS LGT,
           s.MetersAboveSeaLevel AS MAMSL,
           s.ElectricalAccountNumber AS ELC_AC_CD,
           s.ElectricalVendor AS ELC_VNDR_NM,
           s.ElectricalEnergySource AS ELC_ENG_SRC_NM,
           s.SiteOwner AS OWN_NM,
           s.SharedSite AS SHR_F,
           s.OwnershipStatus AS OWN_ST_NM,
           s.Operator AS OPR_NM,
           s.SymbolPowerSaving AS SYMB_PWR_SVG_F,
           strftime(s.Date, '%Y%m%d') AS DatePartKey
    FROM conformed s
    JOIN country_reference c ON c.CNTRY_CD = s.CountryCode
    WHERE s.Date = DATE '2024-03-15'
), conflicts AS (
    SELECT FCT_DT, RBS_KEY
    FROM fact
    WHERE RBS_KEY IS NOT NULL
    GROUP BY FCT_DT, RBS_KEY
    HAVING count(*) > 1
), kept AS (
    SELECT f.*
    FROM fact f
    ANTI JOIN conflicts k ON k.FCT_DT = f.FCT_DT AND k.RBS_KEY = f.RBS_KEY
)
SELECT * FROM kept
