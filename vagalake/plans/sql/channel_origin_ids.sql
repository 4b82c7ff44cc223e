-- uses: apply_channel_dim
SELECT origin_id, count(DISTINCT apply_id) AS applies
FROM apply_channel_dim LEFT JOIN applies_src USING (origin_id)
WHERE report_channel = 'Aviso de Vagas'
GROUP BY origin_id
