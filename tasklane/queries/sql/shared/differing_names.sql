array_to_string(list_filter(
    {{field_names}}, lambda name, place: earlier[place] IS DISTINCT FROM content[place]), ',')
