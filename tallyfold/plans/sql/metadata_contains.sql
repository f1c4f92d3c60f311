SELECT id,
       CASE WHEN document IS NOT NULL THEN coalesce(
           (document -> '$.channel')::VARCHAR = '"card"'
           AND try_cast((document -> '$.attempt')::VARCHAR AS DOUBLE) = 1
           AND list_contains((document -> '$.tags[*]')::VARCHAR[], '"recurring"'),
           false
       ) END AS matches
FROM (SELECT id, if(json_valid(metadata), metadata, NULL) AS document FROM account_transactions)
