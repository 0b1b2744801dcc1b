-- uses: trials
SELECT record_id, phase FROM trials
