-- uses: threat_intel_tables
SELECT * FROM attributes WHERE attribute_deleted IS NOT TRUE
