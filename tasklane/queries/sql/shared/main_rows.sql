SELECT * FROM ({{parsed_messages}}) WHERE topic = 'human_eval_data'
