-- uses: extract_contacts, contact_type_dim, contact_plan
SELECT c.*, contact_type_id, descricao, origem, user_plan, user_plan_price, subscription
FROM extract_contacts c
LEFT JOIN contact_type_dim USING (contact_type_key)
LEFT JOIN contact_plan USING (usr_id, contact_date)
