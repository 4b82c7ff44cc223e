-- uses: parsed_logs
WITH requests AS (
    SELECT *, row_number() OVER () AS request_id,
           CASE WHEN json_type(response, '$.errors') = 'ARRAY'
                THEN json_extract(response, '$.errors[*]') END AS errors
    FROM parsed_logs
    WHERE lake_day IS NOT NULL AND engine = 'cv-position' AND uri = '/cv_rank_position/' AND status = '200'
      AND request_body IS NOT NULL
), entries AS (
    SELECT *, unnest(json_extract(response, '$.positions[*]')) AS entry FROM requests
)
SELECT request_id, local_time AS standout_datetime, lake_day::VARCHAR AS daystamp, request ->> 'origin' AS origin,
       entry ->> 'job_id' AS job_id, entry ->> 'candidate_id' AS user_id, entry ->> 'cv_profile_id' AS profile_id,
       entry ->> 'paying_position' AS paying_position, entry ->> '/non-paying_position' AS non_paying_position,
       entry ->> 'score' AS score,
       entry ->> '/position/100' AS position_100, entry ->> '/position/200' AS position_200,
       entry ->> '/position/300' AS position_300, entry ->> '/position/400' AS position_400,
       entry ->> 'label' AS label, entry ->> 'total_of_cvs' AS total_cvs,
       [(failure ->> 'job_id') FOR failure IN errors] AS job_ids_error,
       [(failure ->> 'error_id') FOR failure IN errors] AS erro_ids,
       local_time::DATE AS standout_date, row_number() OVER () AS aux_id,
       year(lake_day)::INT AS year, month(lake_day)::INT AS month, day(lake_day)::INT AS day
FROM entries
