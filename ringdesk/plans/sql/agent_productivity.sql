-- uses: agent_performance
SELECT agent_id, productivity_index, productivity_index_norm, rank_nrpi FROM agent_performance
