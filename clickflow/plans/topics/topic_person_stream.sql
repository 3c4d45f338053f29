SELECT name, salary, age FROM {{person_messages}}
