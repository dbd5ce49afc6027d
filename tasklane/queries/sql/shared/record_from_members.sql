texts[list_position(names, 'task_id')] AS task_id,
texts[list_position(names, 'prompt')] AS prompt,
texts[list_position(names, 'declaration')] AS declaration,
texts[list_position(names, 'canonical_solution')] AS canonical_solution,
texts[list_position(names, 'buggy_solution')] AS buggy_solution,
texts[list_position(names, 'bug_type')] AS bug_type,
texts[list_position(names, 'failure_symptoms')] AS failure_symptoms,
texts[list_position(names, 'entry_point')] AS entry_point,
texts[list_position(names, 'import_')] AS import_,
texts[list_position(names, 'test_setup')] AS test_setup,
texts[list_position(names, 'test')] AS test,
texts[list_position(names, 'example_test')] AS example_test,
texts[list_position(names, 'signature')] AS signature,
texts[list_position(names, 'docstring')] AS docstring,
texts[list_position(names, 'instruction')] AS instruction
