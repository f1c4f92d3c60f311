SELECT id, (document -> '$.channel')::VARCHAR AS channel_json,
       document ->> '$.channel' AS channel_text, document ->> '$.note' AS note_text,
       json_normalize(document -> '$.device') AS device_json
FROM (SELECT id, if(json_valid(metadata), metadata, NULL) AS document FROM account_transactions)
