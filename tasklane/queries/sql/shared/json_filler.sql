'[^"\[\]{}]|"(?:[^"\\]|\\.)*"'
