-- uses: complete_activity as agent_activity, calls_enriched
SELECT * FROM calls_enriched
