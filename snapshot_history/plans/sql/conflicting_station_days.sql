-- Station-days for which one feed delivers two or more distinct conformed rows.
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
    UNION ALL
    SELECT CAST(ppn_dt AS DATE) AS Date,
           CAST(cntry_cd AS VARCHAR) AS CountryCode,
           CAST(rbs_key AS VARCHAR) AS AnalyticsRBSKey,
           CAST(rbs_cd AS VARCHAR) AS RBSCode,
           CAST(rbs_nm AS VARCHAR) AS RBSName,
           CAST(rbs_cnstr_dt AS DATE) AS ConstructionDate,
           CAST(bgn_svc_dt AS DATE) AS ServiceEffectiveDate,
           CAST(end_svc_dt AS DATE) AS ServiceEndDate,
           CAST(retm_dt AS DATE) AS RetirementDate,
           CAST(rbs_st_nm AS VARCHAR) AS FunctionalStatus,
           CAST(vndr_nm AS VARCHAR) AS VendorName,
           CAST(tchnlgy_cd AS VARCHAR) AS TechnologyCode,
           CAST(site_cd AS VARCHAR) AS SiteID,
           CAST(site_nm AS VARCHAR) AS SiteName,
           CAST(cntlr_key AS VARCHAR) AS AnalyticsControllerKey,
           CAST(cntrl_nm AS VARCHAR) AS ControllerName,
           CAST(cve_cd AS VARCHAR) AS CVECode,
           CAST(cve_nm AS VARCHAR) AS CVEName,
           CAST(bts_ctgry_nm AS VARCHAR) AS Category,
           CAST(stc_tp_nm AS VARCHAR) AS StructureType,
           CAST(role_nm AS VARCHAR) AS Role,
           CAST(terr_nm AS VARCHAR) AS Territory,
           CAST(dept_nm AS VARCHAR) AS Department,
           CAST(mncp_nm AS VARCHAR) AS Municipality,
           CAST(ltt AS FLOAT) AS Latitude,
           CAST(lgt AS FLOAT) AS Longitude,
           CAST(mamsl AS FLOAT) AS MetersAboveSeaLevel,
           CAST(elc_ac_cd AS VARCHAR) AS ElectricalAccountNumber,
           CAST(elc_vndr_nm AS VARCHAR) AS ElectricalVendor,
           CAST(elc_eng_src_nm AS VARCHAR) AS ElectricalEnergySource,
           CAST(own_nm AS VARCHAR) AS SiteOwner,
           CAST(shr_f AS VARCHAR) AS SharedSite,
           CAST(own_st_nm AS VARCHAR) AS OwnershipStatus,
           CAST(opr_nm AS VARCHAR) AS Operator,
           CAST(symb_pwr_svg_f AS VARCHAR) AS SymbolPowerSaving,
           CAST(strftime(ppn_dt, '%Y%m%d') AS VARCHAR) AS DatePartKey,
           'GT' AS source_feed
    FROM gt_station_feed
    UNION ALL
    SELECT CAST(fecha AS DATE) AS Date,
           CAST(pais AS VARCHAR) AS CountryCode,
           CAST(llave_analitica AS VARCHAR) AS AnalyticsRBSKey,
           CAST(codigo_rbs AS VARCHAR) AS RBSCode,
           CAST(nombre_rbs AS VARCHAR) AS RBSName,
           CAST(fecha_construccion AS DATE) AS ConstructionDate,
           CAST(fecha_inicio_servicio AS DATE) AS ServiceEffectiveDate,
           CAST(fecha_fin_servicio AS DATE) AS ServiceEndDate,
           CAST(fecha_retiro AS DATE) AS RetirementDate,
           CAST(estado_funcional AS VARCHAR) AS FunctionalStatus,
           CAST(proveedor AS VARCHAR) AS VendorName,
           CAST(tecnologia AS VARCHAR) AS TechnologyCode,
           CAST(id_sitio AS VARCHAR) AS SiteID,
           CAST(nombre_sitio AS VARCHAR) AS SiteName,
           CAST(llave_controlador AS VARCHAR) AS AnalyticsControllerKey,
           CAST(nombre_controlador AS VARCHAR) AS ControllerName,
           CAST(codigo_cve AS VARCHAR) AS CVECode,
           CAST(nombre_cve AS VARCHAR) AS CVEName,
           CAST(categoria AS VARCHAR) AS Category,
           CAST(tipo_estructura AS VARCHAR) AS StructureType,
           CAST(rol AS VARCHAR) AS Role,
           CAST(territorio AS VARCHAR) AS Territory,
           CAST(departamento AS VARCHAR) AS Department,
           CAST(municipio AS VARCHAR) AS Municipality,
           CAST(latitud AS FLOAT) AS Latitude,
           CAST(longitud AS FLOAT) AS Longitude,
           CAST(altitud_msnm AS FLOAT) AS MetersAboveSeaLevel,
           CAST(cuenta_electrica AS VARCHAR) AS ElectricalAccountNumber,
           CAST(proveedor_electrico AS VARCHAR) AS ElectricalVendor,
           CAST(fuente_energia AS VARCHAR) AS ElectricalEnergySource,
           CAST(propietario_sitio AS VARCHAR) AS SiteOwner,
           CAST(sitio_compartido AS VARCHAR) AS SharedSite,
           CAST(estado_propiedad AS VARCHAR) AS OwnershipStatus,
           CAST(operador AS VARCHAR) AS Operator,
           CAST(ahorro_energia AS VARCHAR) AS SymbolPowerSaving,
           CAST(llave_particion AS VARCHAR) AS DatePartKey,
           'HN' AS source_feed
    FROM hn_station_feed
), rows AS (SELECT DISTINCT * FROM conformed)
SELECT source_feed, Date, CountryCode || '-' || RBSName AS station_key, CAST(count(*) AS BIGINT) AS n_variants
FROM rows
WHERE Date IS NOT NULL AND CountryCode || '-' || RBSName IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
