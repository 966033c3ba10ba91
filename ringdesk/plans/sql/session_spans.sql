-- uses: sessions_built
SELECT *, coalesce(logout_time, TIMESTAMP '20000-01-01') AS until FROM sessions_built
