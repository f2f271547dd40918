SELECT payload_id, id_aluno, verdict, if(verdict = 'ok', len(items), 0)::INTEGER AS item_count
FROM ({{payload_lists}})
