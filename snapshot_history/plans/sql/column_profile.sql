-- Rows, NULLs and distinct non-NULL values of every physical feed column.
SELECT 'BO' AS source_feed, column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM (SELECT CAST("Date" AS VARCHAR) AS "Date", CAST("CountryCode" AS VARCHAR) AS "CountryCode", CAST("AnalyticsRBSKey" AS VARCHAR) AS "AnalyticsRBSKey", CAST("RBSCode" AS VARCHAR) AS "RBSCode", CAST("RBSName" AS VARCHAR) AS "RBSName", CAST("ConstructionDate" AS VARCHAR) AS "ConstructionDate", CAST("ServiceEffectiveDate" AS VARCHAR) AS "ServiceEffectiveDate", CAST("ServiceEndDate" AS VARCHAR) AS "ServiceEndDate", CAST("RetirementDate" AS VARCHAR) AS "RetirementDate", CAST("FunctionalStatus" AS VARCHAR) AS "FunctionalStatus", CAST("VendorName" AS VARCHAR) AS "VendorName", CAST("TechnologyCode" AS VARCHAR) AS "TechnologyCode", CAST("SiteID" AS VARCHAR) AS "SiteID", CAST("SiteName" AS VARCHAR) AS "SiteName", CAST("AnalyticsControllerKey" AS VARCHAR) AS "AnalyticsControllerKey", CAST("ControllerName" AS VARCHAR) AS "ControllerName", CAST("CVECode" AS VARCHAR) AS "CVECode", CAST("CVEName" AS VARCHAR) AS "CVEName", CAST("Category" AS VARCHAR) AS "Category", CAST("StructureType" AS VARCHAR) AS "StructureType", CAST("Role" AS VARCHAR) AS "Role", CAST("Territory" AS VARCHAR) AS "Territory", CAST("Department" AS VARCHAR) AS "Department", CAST("Municipality" AS VARCHAR) AS "Municipality", CAST("Latitude" AS VARCHAR) AS "Latitude", CAST("Longitude" AS VARCHAR) AS "Longitude", CAST("MetersAboveSeaLevel" AS VARCHAR) AS "MetersAboveSeaLevel", CAST("ElectricalAccountNumber" AS VARCHAR) AS "ElectricalAccountNumber", CAST("ElectricalVendor" AS VARCHAR) AS "ElectricalVendor", CAST("ElectricalEnergySource" AS VARCHAR) AS "ElectricalEnergySource", CAST("SiteOwner" AS VARCHAR) AS "SiteOwner", CAST("SharedSite" AS VARCHAR) AS "SharedSite", CAST("OwnershipStatus" AS VARCHAR) AS "OwnershipStatus", CAST("Operator" AS VARCHAR) AS "Operator", CAST("SymbolPowerSaving" AS VARCHAR) AS "SymbolPowerSaving", CAST("DatePartKey" AS VARCHAR) AS "DatePartKey" FROM bo_station_feed)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ("Date", "CountryCode", "AnalyticsRBSKey", "RBSCode", "RBSName", "ConstructionDate", "ServiceEffectiveDate", "ServiceEndDate", "RetirementDate", "FunctionalStatus", "VendorName", "TechnologyCode", "SiteID", "SiteName", "AnalyticsControllerKey", "ControllerName", "CVECode", "CVEName", "Category", "StructureType", "Role", "Territory", "Department", "Municipality", "Latitude", "Longitude", "MetersAboveSeaLevel", "ElectricalAccountNumber", "ElectricalVendor", "ElectricalEnergySource", "SiteOwner", "SharedSite", "OwnershipStatus", "Operator", "SymbolPowerSaving", "DatePartKey"))
GROUP BY column_name
UNION ALL
SELECT 'GT' AS source_feed, column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM (SELECT CAST("ppn_dt" AS VARCHAR) AS "ppn_dt", CAST("cntry_cd" AS VARCHAR) AS "cntry_cd", CAST("rbs_key" AS VARCHAR) AS "rbs_key", CAST("rbs_cd" AS VARCHAR) AS "rbs_cd", CAST("rbs_nm" AS VARCHAR) AS "rbs_nm", CAST("rbs_cnstr_dt" AS VARCHAR) AS "rbs_cnstr_dt", CAST("bgn_svc_dt" AS VARCHAR) AS "bgn_svc_dt", CAST("end_svc_dt" AS VARCHAR) AS "end_svc_dt", CAST("retm_dt" AS VARCHAR) AS "retm_dt", CAST("rbs_st_nm" AS VARCHAR) AS "rbs_st_nm", CAST("vndr_nm" AS VARCHAR) AS "vndr_nm", CAST("tchnlgy_cd" AS VARCHAR) AS "tchnlgy_cd", CAST("site_cd" AS VARCHAR) AS "site_cd", CAST("site_nm" AS VARCHAR) AS "site_nm", CAST("cntlr_key" AS VARCHAR) AS "cntlr_key", CAST("cntrl_nm" AS VARCHAR) AS "cntrl_nm", CAST("cve_cd" AS VARCHAR) AS "cve_cd", CAST("cve_nm" AS VARCHAR) AS "cve_nm", CAST("bts_ctgry_nm" AS VARCHAR) AS "bts_ctgry_nm", CAST("stc_tp_nm" AS VARCHAR) AS "stc_tp_nm", CAST("role_nm" AS VARCHAR) AS "role_nm", CAST("terr_nm" AS VARCHAR) AS "terr_nm", CAST("dept_nm" AS VARCHAR) AS "dept_nm", CAST("mncp_nm" AS VARCHAR) AS "mncp_nm", CAST("ltt" AS VARCHAR) AS "ltt", CAST("lgt" AS VARCHAR) AS "lgt", CAST("mamsl" AS VARCHAR) AS "mamsl", CAST("elc_ac_cd" AS VARCHAR) AS "elc_ac_cd", CAST("elc_vndr_nm" AS VARCHAR) AS "elc_vndr_nm", CAST("elc_eng_src_nm" AS VARCHAR) AS "elc_eng_src_nm", CAST("own_nm" AS VARCHAR) AS "own_nm", CAST("shr_f" AS VARCHAR) AS "shr_f", CAST("own_st_nm" AS VARCHAR) AS "own_st_nm", CAST("opr_nm" AS VARCHAR) AS "opr_nm", CAST("symb_pwr_svg_f" AS VARCHAR) AS "symb_pwr_svg_f", CAST("extract_ts" AS VARCHAR) AS "extract_ts", CAST("src_file" AS VARCHAR) AS "src_file" FROM gt_station_feed)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ("ppn_dt", "cntry_cd", "rbs_key", "rbs_cd", "rbs_nm", "rbs_cnstr_dt", "bgn_svc_dt", "end_svc_dt", "retm_dt", "rbs_st_nm", "vndr_nm", "tchnlgy_cd", "site_cd", "site_nm", "cntlr_key", "cntrl_nm", "cve_cd", "cve_nm", "bts_ctgry_nm", "stc_tp_nm", "role_nm", "terr_nm", "dept_nm", "mncp_nm", "ltt", "lgt", "mamsl", "elc_ac_cd", "elc_vndr_nm", "elc_eng_src_nm", "own_nm", "shr_f", "own_st_nm", "opr_nm", "symb_pwr_svg_f", "extract_ts", "src_file"))
GROUP BY column_name
UNION ALL
SELECT 'HN' AS source_feed, column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM (SELECT CAST("fecha" AS VARCHAR) AS "fecha", CAST("pais" AS VARCHAR) AS "pais", CAST("llave_analitica" AS VARCHAR) AS "llave_analitica", CAST("codigo_rbs" AS VARCHAR) AS "codigo_rbs", CAST("nombre_rbs" AS VARCHAR) AS "nombre_rbs", CAST("fecha_construccion" AS VARCHAR) AS "fecha_construccion", CAST("fecha_inicio_servicio" AS VARCHAR) AS "fecha_inicio_servicio", CAST("fecha_fin_servicio" AS VARCHAR) AS "fecha_fin_servicio", CAST("fecha_retiro" AS VARCHAR) AS "fecha_retiro", CAST("estado_funcional" AS VARCHAR) AS "estado_funcional", CAST("proveedor" AS VARCHAR) AS "proveedor", CAST("tecnologia" AS VARCHAR) AS "tecnologia", CAST("id_sitio" AS VARCHAR) AS "id_sitio", CAST("nombre_sitio" AS VARCHAR) AS "nombre_sitio", CAST("llave_controlador" AS VARCHAR) AS "llave_controlador", CAST("nombre_controlador" AS VARCHAR) AS "nombre_controlador", CAST("codigo_cve" AS VARCHAR) AS "codigo_cve", CAST("nombre_cve" AS VARCHAR) AS "nombre_cve", CAST("categoria" AS VARCHAR) AS "categoria", CAST("tipo_estructura" AS VARCHAR) AS "tipo_estructura", CAST("rol" AS VARCHAR) AS "rol", CAST("territorio" AS VARCHAR) AS "territorio", CAST("departamento" AS VARCHAR) AS "departamento", CAST("municipio" AS VARCHAR) AS "municipio", CAST("latitud" AS VARCHAR) AS "latitud", CAST("longitud" AS VARCHAR) AS "longitud", CAST("altitud_msnm" AS VARCHAR) AS "altitud_msnm", CAST("cuenta_electrica" AS VARCHAR) AS "cuenta_electrica", CAST("proveedor_electrico" AS VARCHAR) AS "proveedor_electrico", CAST("fuente_energia" AS VARCHAR) AS "fuente_energia", CAST("propietario_sitio" AS VARCHAR) AS "propietario_sitio", CAST("sitio_compartido" AS VARCHAR) AS "sitio_compartido", CAST("estado_propiedad" AS VARCHAR) AS "estado_propiedad", CAST("operador" AS VARCHAR) AS "operador", CAST("ahorro_energia" AS VARCHAR) AS "ahorro_energia", CAST("llave_particion" AS VARCHAR) AS "llave_particion" FROM hn_station_feed)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ("fecha", "pais", "llave_analitica", "codigo_rbs", "nombre_rbs", "fecha_construccion", "fecha_inicio_servicio", "fecha_fin_servicio", "fecha_retiro", "estado_funcional", "proveedor", "tecnologia", "id_sitio", "nombre_sitio", "llave_controlador", "nombre_controlador", "codigo_cve", "nombre_cve", "categoria", "tipo_estructura", "rol", "territorio", "departamento", "municipio", "latitud", "longitud", "altitud_msnm", "cuenta_electrica", "proveedor_electrico", "fuente_energia", "propietario_sitio", "sitio_compartido", "estado_propiedad", "operador", "ahorro_energia", "llave_particion"))
GROUP BY column_name
