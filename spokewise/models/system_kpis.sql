WITH staged AS {staged_snapshots}, audit AS {ingestion_audit}
SELECT * FROM {kpis_of_staged}
