SELECT character_name, actor, appearances FROM characters
