SELECT bank_id, coalesce(app.bank_name, app.bank, stored.bank_name) AS bank_name,
    coalesce(app.app_name, stored.app_name) AS app_name,
    CASE
        WHEN stored.app_name IS NULL THEN 'inserted'
        WHEN app.app_name IS NULL THEN 'kept'
        WHEN stored.app_name = app.app_name AND stored.bank_name = coalesce(app.bank_name, app.bank)
            THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM bank_apps AS app FULL JOIN stored_banks AS stored USING (bank_id)
