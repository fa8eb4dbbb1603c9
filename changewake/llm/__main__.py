from changewake.llm.commands import main

main()
