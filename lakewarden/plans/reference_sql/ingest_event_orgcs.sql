-- uses: threat_intel_tables
SELECT * FROM orgcs
