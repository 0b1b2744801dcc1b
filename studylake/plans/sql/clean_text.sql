-- uses: trials
SELECT record_id, f['brief_title'].text AS brief_title, f['official_title'].text AS official_title
FROM trials
